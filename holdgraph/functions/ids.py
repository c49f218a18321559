"""Build registry keys and encode them as the 18-digit vertex ids used in graph files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdgraph.codes import PERSON_INVESTOR_TYPES

ID_DIGITS = 18

# The id of the empty key, shared by all persons without a key.
PLACEHOLDER_ID = int("1" * ID_DIGITS)

# Printable ASCII codes have at least two digits, so this many characters fill an id.
_PRINTABLE_CHARS_PER_ID = ID_DIGITS // 2


def is_person_investor(investor_type: Column) -> Column:
    """Return whether an investor type code denotes a natural person."""
    return investor_type.isin(*PERSON_INVESTOR_TYPES)


def institution_key(name: Column, reg_number: Column) -> Column:
    """Build an institution key: the MD5 hex digest of its name plus its registration number."""
    return F.concat(F.md5(name), reg_number)


def legal_rep_key(company_key: Column) -> Column:
    """Build a synthetic key for a company's legal representative, who is unnamed in the feeds."""
    return F.concat(company_key, F.lit("1"))


def _encode_printable_suffix(key: Column) -> Column:
    """Concatenate the character codes of a key's suffix, or return null if not printable ASCII.

    This fast path covers nearly every key and avoids both an array and an interpreted lambda.
    """
    suffix = F.substring(
        key.cast("binary"), -_PRINTABLE_CHARS_PER_ID, _PRINTABLE_CHARS_PER_ID
    ).cast("string")
    codes = (
        F.ascii(F.substring(suffix, i + 1, 1)) for i in range(_PRINTABLE_CHARS_PER_ID)
    )
    return F.when(suffix.rlike(f"[ -~]{{{_PRINTABLE_CHARS_PER_ID}}}"), F.concat(*codes))


def id_text(key: Column, keep_digits: bool = False) -> Column:
    """Encode a key as a string of exactly 18 digits.

    Each UTF-16 code unit is replaced by its decimal value; ASCII digits are left unchanged if
    ``keep_digits`` is set. The id is the last 18 digits of the result, left-padded with ones.
    Keys with the same suffix therefore collide; use the key dictionary for collision-free ids.
    """

    def encode_char(character: Column) -> Column:
        code_point = F.ascii(character)
        high_surrogate = 0xD800 + F.shiftright(code_point - 0x10000, 10)
        low_surrogate = 0xDC00 + code_point.bitwiseAND(0x3FF)
        is_passthrough = character == ""
        if keep_digits:
            is_passthrough |= character.between("0", "9")
        return (
            F.when(is_passthrough, character)
            .when(code_point <= 0xFFFF, code_point.cast("string"))
            .otherwise(
                F.concat(high_surrogate.cast("string"), low_surrogate.cast("string"))
            )
        )

    # Each character yields at least one digit, so only the last 18 can affect the id.
    characters = F.split(F.right(key, F.lit(ID_DIGITS)), "")
    encoded = F.array_join(F.transform(characters, encode_char), "")
    if not keep_digits:
        encoded = F.coalesce(_encode_printable_suffix(key), encoded)
    return F.substring(F.concat(F.lit("1" * ID_DIGITS), encoded), -ID_DIGITS, ID_DIGITS)


def encode_id(key: Column, keep_digits: bool = False) -> Column:
    """Encode a key with :func:`id_text` and cast the result to bigint."""
    return id_text(key, keep_digits).cast("bigint")
