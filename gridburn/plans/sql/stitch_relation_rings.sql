SELECT relation_id, first_way_id, way_ids, node_ids FROM relation_rings
