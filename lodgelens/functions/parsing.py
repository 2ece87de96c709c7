"""Strict parsers for numbers and names in scraped text. Malformed input never fails a job."""


def parse_number(text: str, sql_type: str) -> str:
    """Parse text as an ``int``, ``bigint`` or finite ``double``, returning null if invalid.

    Surrounding whitespace is ignored. This runs ten times per record, so it avoids regular
    expressions and casts only once.
    """
    value = f"try_cast({text} AS {sql_type})"
    if sql_type != "double":
        return value
    # Reject Java literals such as 12d, 12f and 0x1p3, which the cast would accept.
    is_java_literal = " OR ".join(
        f"contains({text}, '{letter}')" for letter in "dDfFxX"
    )
    # Modulo infinity maps infinite values to NaN and leaves finite values unchanged.
    return f"if({is_java_literal}, NULL, nanvl({value} % double('Infinity'), NULL))"


def parse_income(text: str) -> str:
    """Parse a census income, e.g. ``250,000+`` as 250000. Negative suppression codes become null."""
    digits = f"nullif(regexp_replace({text}, '[^0-9]', ''), '')"
    return f"if(startswith({text}, '-'), NULL, try_cast({digits} AS double))"


def parse_price(text: str) -> str:
    """Parse a price like ``$1,250.00``, returning null for malformed values such as ``34,5``."""
    pattern = r"\A\s*\$?\s*([0-9]{1,3}(,[0-9]{3}){1,4}|[0-9]{1,15})(\.[0-9]+)?\s*\z"
    return f"if({text} RLIKE r'{pattern}', try_cast(translate({text}, '$,', '') AS double), NULL)"


def normalize_text(text: str) -> str:
    """Lowercase and trim the text."""
    return f"trim(lower({text}))"


def parse_permit_number(licence: str) -> str:
    """Normalize a licence to a permit number, or null if it has no digits (e.g. 'Exempt')."""
    return f"if({licence} RLIKE '[0-9]', {normalize_text(licence)}, NULL)"


def strip_quotes(field: str) -> str:
    """Strip the enclosing double quotes from a field, if present."""
    return rf"""regexp_replace({field}, r'(?s)\A"(.*)"\z', '$1')"""


def tokenize_words(text: str) -> str:
    """Strip markup tags and split the text into lowercase word and number tokens, in order."""
    plain_text = f"regexp_replace(lower({text}), '</?[a-z][^<>]*+>', ' ')"
    return rf"regexp_extract_all({plain_text}, r'[\p{{L}}\p{{M}}\p{{N}}]++', 0)"
