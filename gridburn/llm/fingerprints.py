"""FracMinHash text sketches, implemented with built-in expressions only.

A sketch is the sorted set of a text's shingle hashes that fall in the lowest 1/scale of the hash
range (Irber et al., 2022). All texts use the same sampling threshold, so sketches grow with text
length, can be merged by union, and can estimate the containment of a short text in a much longer one.
The minimum hash is kept even if it exceeds the threshold, so very short texts remain distinguishable.
Such a hash does not count towards containment, because the sketches of longer texts omit it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.llm.corpus import text_or_empty

SCALE = 8
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


def build_sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of a text, ignoring differences in case and whitespace.

    Text shorter than `shingle_words` is treated as a single shingle. Null or blank text yields an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + n) for n in range(shingle_words))), 1
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"\S+"), 0)
    return _downsample_hashes(_evaluate_once(words, hash_shingles), scale)


def merge_sketches(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Return the union of two sketches. A `scale` larger than the one they were built with downsamples the result."""
    return _downsample_hashes(F.concat(left, right), scale)


def sample_size(sketch: Column, scale: int = SCALE) -> Column:
    """Count the hashes within the sampling threshold. Only these contribute to `containment`."""
    return F.when(F.get(sketch, 0) <= _MAX_HASH // scale, F.size(sketch)).otherwise(0)


def containment(query: Column, reference: Column, scale: int = SCALE) -> Column:
    """Estimate the fraction of the shingles in `query` that also appear in `reference`.

    Returns null if the `sample_size` of `query` is 0, as there is nothing to estimate from.
    """
    return F.try_divide(
        F.size(F.array_intersect(query, reference)), sample_size(query, scale)
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(F.array_union(left, right))), F.lit(1.0)
    )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a fingerprint string into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, versions: Mapping[str, str] | None = None, scale: int = SCALE
) -> DataFrame:
    """Add a `fingerprint` of `text` and compare it with other text columns in the same row.

    `versions` maps names to text columns. Each entry adds `<name>_fingerprint` and `near_<name>`, the
    `containment` of `text` in that version. `n_sampled` is the `sample_size` used for the estimate. If
    it is 0, containment cannot be estimated and `near_<name>` only indicates whether the fingerprints
    are equal. No shuffle is required.

    Each input row, including duplicates, produces one output row, and identical texts get identical
    fingerprints. Null or empty text yields an empty string; long text yields about two characters per
    word. Other columns are preserved, except that existing columns with an output column's name are
    overwritten. Empty input returns an empty DataFrame.
    """
    versions = versions or {}
    sketches = F.array(
        *(build_sketch(column, scale) for column in ("text", *versions.values()))
    )
    text_sketch, *version_sketches = (
        F.col("fingerprint")[n] for n in range(1 + len(versions))
    )
    output_columns = {
        "fingerprint": to_fingerprint(text_sketch),
        "n_sampled": sample_size(text_sketch, scale).cast("bigint"),
    }
    for name, version_sketch in zip(versions, version_sketches):
        similarity = F.coalesce(
            containment(text_sketch, version_sketch, scale),
            (text_sketch == version_sketch).cast("double"),
        )
        output_columns |= {
            f"{name}_fingerprint": to_fingerprint(version_sketch),
            f"near_{name}": similarity,
        }
    return docs.withColumn("fingerprint", sketches).withColumns(output_columns)


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    if scale < 1:
        raise ValueError("scale must be at least 1")

    def downsample(values: Column) -> Column:
        sampled = F.filter(values, lambda value: value <= _MAX_HASH // scale)
        return F.sort_array(
            F.array_union(sampled, F.array_compact(F.array(F.array_min(values))))
        )

    return _evaluate_once(hashes, downsample)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a higher-order function, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]
