"""Column expressions for `key=value` tags. Inputs are passed as column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in tag keys and values in feature text.
_KEY_CHARS = r"a-z\p{L}\p{N}_:\-"
_VALUE_CHARS = _KEY_CHARS + "./%"

_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]*+"
# The lookbehind keeps matching linear on long words that are not followed by an equals sign.
_PAIR_PATTERN = (
    rf'(?<![{_KEY_CHARS}])([{_KEY_CHARS}]++)"?{_SPACE}={_SPACE}"?([{_VALUE_CHARS}]++)'
)
# Fast path: nearly all input is comma-separated pairs with unique keys, which can simply be split.
_CANONICAL_TAGS_PATTERN = (
    rf"\A (?:([{_KEY_CHARS}]++=)[{_VALUE_CHARS}]++(?:\z|(?!.*,\1),(?=.)))++\z"
)
_MAX_CANONICAL_TEXT_CHARS = 1000

# Code points escaped as %hex% in feature text: the escape character, separators and line breaks.
_ESCAPED_CODE_POINTS = [ord(char) for char in "% ,=@\n\v\f\r"] + [
    0x1C,
    0x1D,
    0x1E,
    0x85,
    0x2028,
    0x2029,
]


def extract_tag_keys(text: str) -> Column:
    """Extract all tag keys from loosely formatted text, preserving order and duplicates."""
    return F.expr(_extract_pair_group_sql(text, 1))


def parse_tags(text: str) -> Column:
    """Parse loosely formatted text into a map of tags, keeping the last value for duplicate keys."""
    keys = _extract_pair_group_sql(text, 1)
    values = _extract_pair_group_sql(text, 2)
    fallback_sql = f"""
        transform(array(struct(reverse({keys}) AS keys, reverse({values}) AS values)), pairs ->
            map_from_entries(transform(array_distinct(pairs.keys), k ->
                (k, element_at(pairs.values, int(array_position(pairs.keys, k)))))))[0]"""
    is_canonical = f"octet_length({text}) <= {_MAX_CANONICAL_TEXT_CHARS} AND {text} RLIKE r'{_CANONICAL_TAGS_PATTERN}'"
    return F.expr(
        f"IF({is_canonical}, str_to_map(ltrim({text}), ',', '='), {fallback_sql})"
    )


def _extract_pair_group_sql(text: str, group: int) -> str:
    return f"regexp_extract_all({text}, r'{_PAIR_PATTERN}', {group})"


def tag_key(tag: str) -> Column:
    """Return the text before the first equals sign, or the whole tag if there is none."""
    return F.substring_index(tag, "=", 1)


def tag_value(tag: str) -> Column:
    """Return the text after the first equals sign, or null if there is none."""
    return F.expr(f"get(split({tag}, '=', 2), 1)")


def truncate_tag_value(value: str) -> Column:
    """A value up to its first character that a pair cannot hold: `street;other` is `street`."""
    return F.regexp_extract(value, f"^[{_VALUE_CHARS}]*+", 0)


def sorted_tags(tags: str) -> Column:
    """Convert a map of tags to a sorted array of `key=value` strings."""
    return F.expr(
        f"sort_array(transform(map_entries({tags}), t -> concat(t.key, '=', t.value)))"
    )


def format_tags(tags: str) -> Column:
    """Serialize a map of tags as a single line of escaped, comma-separated `key=value` pairs."""
    pair = (
        f"concat({_escape_sql('t.key')}, '=', coalesce({_escape_sql('t.value')}, ''))"
    )
    return F.expr(f"array_join(transform(map_entries({tags}), t -> {pair}), ',')")


def truncate_exported_pair(pair: str) -> Column:
    """Truncate the value of a `format_tags` pair where `truncate_tag_value` would have before escaping."""
    return F.regexp_extract(
        pair, f"^[^=]*+=(?:%25%|[{_VALUE_CHARS.replace('%', '')}])*+", 0
    )


def _escape_sql(text: str) -> str:
    escaped = text
    for code in _ESCAPED_CODE_POINTS:
        escaped = rf"regexp_replace({escaped}, r'\x{{{code:x}}}', '%{code:x}%')"
    special_chars = "".join(rf"\x{{{code:x}}}" for code in _ESCAPED_CODE_POINTS)
    return f"IF({text} RLIKE r'[{special_chars}]', {escaped}, {text})"
