SELECT -180.000823370733258e0 AS west, 88.000761862916562e0 AS north, 0.0026949458523585646e0 AS res,
       133584::BIGINT AS width, 65308::BIGINT AS height
