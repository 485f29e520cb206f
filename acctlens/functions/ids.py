"""Account id normalization."""

from string import ascii_lowercase, digits

from acctlens.functions.expressions import characters

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# The file, group, record and unit separators, which are also trimmed from ids.
_SEPARATORS = (0x001C, 0x001D, 0x001E, 0x001F)
# Zero-width space, non-joiner and joiner, and the byte order mark.
_INVISIBLE = (0x200B, 0x200C, 0x200D, 0xFEFF)
# Fast path for nearly all ids. Java uses a lookup table for listed characters, branches for ranges.
_CLEAN_ID_PATTERN = rf"\A[{ascii_lowercase}{digits}_-]*+\z"


def strip_white_space(text: str) -> str:
    return f"btrim({text}, {characters(_WHITE_SPACE)})"


def clean_id(raw_id: str) -> str:
    """Normalize an id: apply NFKC, remove invisible characters, trim and lowercase.

    Null becomes the empty string. This is not idempotent, so apply it only once: removing an
    invisible character can leave two adjacent characters that a second pass would compose.

    Spark has no NFKC function, so this calls the bundled ICU library, and only for the few ids that
    need it. Lowercasing also calls ICU directly: ``lower`` uses it too, but its first call spends
    several seconds on every executor initializing unrelated tables.
    """
    composed = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {raw_id}, true)"
    visible = f"translate({composed}, {characters(_INVISIBLE)}, '')"
    trimmed = f"btrim({visible}, {characters(_WHITE_SPACE + _SEPARATORS)})"
    # Lowercase I explicitly because a Turkish default locale would map it to a dotless i.
    locale_safe = f"replace({trimmed}, 'I', 'i')"
    lowercased = f"reflect('com.ibm.icu.lang.UCharacter', 'toLowerCase', {locale_safe})"
    return f"IF({raw_id} NOT RLIKE r'{_CLEAN_ID_PATTERN}', {lowercased}, coalesce({raw_id}, ''))"


def short_key(column: str) -> str:
    """Map an id to a key of at most 16 bytes, for equality comparisons only. Preserves nulls.

    Ids under 16 bytes are unchanged. Others are hashed with SHA-256 truncated to 96 bits, so the
    probability of any collision among a billion ids is below one in a hundred billion.
    """
    digest = f"base64(unhex(left(sha2({column}, 256), 24)))"
    return f"IF(octet_length({column}) < 16, {column}, {digest})"
