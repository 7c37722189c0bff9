"""Group rare spelling variants in a vocabulary under frequent words at edit distance 1.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie of
reversed words (see `tries`). A (prefix, suffix) node pair therefore identifies a word with one wildcard
position. Each word has one deletion pair per letter and one insertion pair per gap where a letter could
be inserted. Words that share a deletion pair differ by a substitution. If a word's deletion pair is
another word's insertion pair, it is that word with one letter inserted (Belazzougui, "Faster and
space-optimal edit distance 1 dictionary", 2009).

A pair matches at most one word per letter of the alphabet, plus one, so there are no hot keys. Neighbours
are counted and compared by aggregating over each pair, without enumerating word-to-word matches.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridburn.llm.corpus import text_or_empty
from gridburn.llm.tries import with_trie_nodes
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, materialized, repartition_by_hash

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10

# Reference implementation of `group_variants` in DuckDB SQL, over a `vocabulary` (word, n) table.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE holes AS (
    SELECT word, left(word, i - 1) AS head, substr(word, i + 1) AS tail
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM vocabulary)),
shortened AS (SELECT holes.word, vocabulary.word AS other FROM holes JOIN vocabulary ON vocabulary.word = head || tail),
near AS (
    SELECT a.word, b.word AS other FROM holes a JOIN holes b USING (head, tail) WHERE a.word <> b.word
    UNION SELECT word, other FROM shortened UNION SELECT other, word FROM shortened),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN vocabulary ON vocabulary.word = other GROUP BY near.word),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(other_n >= 10 * n, other, NULL) AS form, if(other_n >= 10 * n, other_n, NULL) AS form_n
    FROM vocabulary LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON forms.form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""


def extract_words(
    docs: DataFrame, min_chars: int = MIN_CHARS, letters: str = LETTERS
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of `min_chars` or more `letters`, with A-Z lowercased.

    Texts are not truncated, and null or empty text produces no words. Duplicate rows are not
    deduplicated. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?<!{letters}){letters}{{{min_chars},}}+"), 0
    )
    ascii_lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    # `translate` is slow, so use it only for non-ASCII tokens, where `lower` could change more than A-Z.
    word = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(
        ascii_lowered
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_chars` characters and `min_count` occurrences."""
    word_counts = words.groupBy("word").agg(
        F.count_if(F.length("word") >= min_chars).alias("n")
    )
    return word_counts.where(F.col("n") >= max(min_count, 1))


@materialized
def group_variants(
    vocabulary: DataFrame, ratio: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Map each `word` with count `n` to its preferred spelling `form` and its canonical spelling `root`.

    Two words are neighbours if they differ by the insertion, deletion or substitution of one code point.
    A word's `form` is its most frequent neighbour if that is at least `ratio` times as frequent, and null
    otherwise. Ties are broken by code-point order. `root` is found by following `form` transitively.
    The output also includes `n`, the number of neighbours `n_near`, and the form's count `form_n`.

    Words may have any length, including zero. Counts for duplicate words are summed. Null words and words
    whose total count is null or less than 1 are dropped. Other columns are ignored. Empty input produces
    empty output.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    totals = vocabulary.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = materialize(totals.where("word IS NOT NULL AND n >= 1"))
    words = materialize(
        with_trie_nodes(words, F.col("word"), "forward").select(
            "word", "n", "forward.*"
        )
    )
    words = materialize(with_trie_nodes(words, F.reverse("word"), "backward"))

    neighbours = materialize(_find_neighbours(_build_affix_pairs(words), ratio))
    forms = neighbours.where("form IS NOT NULL").select("place", "form")
    resolved = _replace_ids_with_words(
        _replace_ids_with_words(_resolve_roots(forms), "root", words), "form", words
    )
    return (
        words.join(neighbours.drop("form"), "place", "left")
        .join(resolved, "place", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _build_affix_pairs(words: DataFrame) -> DataFrame:
    """Return the `prefix` and `suffix` trie nodes around each letter (`skips` is true) and each gap of a word.

    Deleting any letter in a run of identical letters gives the same word, so only the last has `shortens` set.
    """
    with_letters = words.selectExpr(
        "place", "n", "nodes", "backward.nodes AS ends", "split(word, '') AS letters"
    )
    edit_positions = with_letters.selectExpr(
        "*", "explode(sequence(0, 2 * size(nodes) - 2)) AS hole"
    )
    return edit_positions.selectExpr(
        "nodes[hole >> 1] AS prefix",
        "ends[size(nodes) - 1 - ((hole + 1) >> 1)] AS suffix",
        "hole % 2 = 1 AS skips",
        "hole % 2 = 1 AND NOT get(letters, hole >> 1) <=> get(letters, (hole >> 1) + 1) AS shortens",
        "place",
        "n",
    )


def _find_neighbours(pairs: DataFrame, ratio: float) -> DataFrame:
    """For each word with neighbours, return their count `n_near` and the ID and count of its `form`, if any.

    The most frequent word for a pair may be the word itself, in which case no other word for that pair
    can be its form.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    pair_stats = repartition_by_hash(pairs, "prefix", "suffix").withColumns(
        {
            "words": F.count("*").over(pair_window),
            "skipping": F.count_if("skips").over(pair_window),
            "shortening": F.count_if("shortens").over(pair_window),
            "best": F.max(F.struct("n", (-F.col("place")).alias("earliness"))).over(
                pair_window
            ),
        }
    )
    word_stats = (
        pair_stats.where("words > 1")
        .groupBy("place", "n")
        .agg(
            F.expr(
                "sum(IF(skips, skipping - 1 + IF(shortens, words - skipping, 0), shortening)) AS n_near"
            ),
            F.max("best").alias("best"),
        )
    )
    best = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    return word_stats.select(
        "place", "n_near", (-best["earliness"]).alias("form"), best["n"].alias("form_n")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add each `form`'s `root` by pointer jumping. Counts grow geometrically along a chain, so chains are short."""
    chains = materialize(forms.selectExpr("*", "form AS root", "true AS has_moved"))
    while not chains.where("has_moved").isEmpty():
        next_hops = chains.selectExpr("place AS root", "root AS further")
        chains = materialize(
            salted_join(chains, next_hops, ["root"], ["place"], "left").selectExpr(
                "place",
                "form",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS has_moved",
            )
        )
    return chains.drop("has_moved")


def _replace_ids_with_words(df: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Replace the word IDs (`place` values) in `column` with the corresponding words."""
    word_lookup = words.select(F.col("place").alias(column), "word")
    joined = salted_join(df, word_lookup, [column], ["place"])
    return materialize(joined.drop(column).withColumnRenamed("word", column))
