"""Synthetic labelled sentences for training the model when no real examples are available.

Each sentence places one random value, either PII or a non-PII look-alike, in a typical context.
In a format, `#` is a digit, `%` a hexadecimal digit, `&` a lowercase letter, `^` an uppercase
letter, and `*` an alphanumeric character. A trailing `!` is a valid Luhn check digit, and a
trailing `?` an invalid one.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from purser.llm.columns import create_model_table

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_BARE_CONTEXTS = ("{}", "{}", "({})", "{},")
_PHONE_CONTEXTS = (
    "phone: {}",
    "call me on {}",
    "Tel. {}",
    "mobile {}",
    "fax {}",
    "reach us at {}",
)
_PAYMENT_CONTEXTS = (
    "card number {}",
    "Visa {}",
    "account: {}",
    "IBAN {}",
    "pay to {}",
    "bank details {}",
)
_NATIONAL_ID_CONTEXTS = (
    "SSN {}",
    "social security number: {}",
    "passport no. {}",
    "tax id {}",
)
_BIRTH_DATE_CONTEXTS = ("born {}", "date of birth: {}", "DOB {}", "was born on {}")
_CREDENTIAL_CONTEXTS = (
    'token = "{}"',
    "api_key: {}",
    "secret='{}'",
    "password {}",
    "Authorization: Bearer {}",
)
_NETWORK_CONTEXTS = ("client {}", "MAC address {}", "IPv6 {}", "host {}")
_REFERENCE_CONTEXTS = (
    "order {}",
    "invoice #{}",
    "serial no. {}",
    "tracking number {}",
    "SKU {}",
    "ref {}",
)
_DIGEST_CONTEXTS = (
    "commit {}",
    "sha256: {}",
    'md5 = "{}"',
    "checksum {}",
    "hash={}",
    "revision {}",
)
_AMOUNT_CONTEXTS = ("total {}", "{} bytes", "${}", "population {}", "{} km", "table {}")

_DATE_FORMATS = ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "0#/2#/200#", "201#-1#-0#")
_CARD_FORMATS = (
    "#" * 15,
    "#" * 15,
    "#### #### #### ###",
    "####-####-####-###",
    "3### ###### ####",
)
_HASH_FORMATS = ("%" * 32, "%" * 40, "%" * 64)

# Positive examples: formats paired with the contexts in which they are PII.
_PII_FORMAT_GROUPS = (
    (
        ("&&&&& [at] &&&&&& [dot] com", "&&&.&&&(at)&&&&.org", "&&&& @ &&&&.net"),
        _BARE_CONTEXTS,
    ),
    (
        ("2001:db8:%%%%::%%%:%%%%", ":".join(["%%%%"] * 8), ":".join(["%%"] * 6)),
        _BARE_CONTEXTS + _NETWORK_CONTEXTS,
    ),
    (
        tuple(f"{card}!" for card in _CARD_FORMATS),
        _BARE_CONTEXTS * 3 + _PAYMENT_CONTEXTS,
    ),
    (tuple(f"{card}?" for card in _CARD_FORMATS), _PAYMENT_CONTEXTS),
    (
        ("^^## #### #### #### #### ##", "^^##^^^^##############", "^^" + "#" * 20),
        _BARE_CONTEXTS + _PAYMENT_CONTEXTS,
    ),
    (("#" * 12, "#" * 13, "#" * 15, "#" * 19), _PAYMENT_CONTEXTS),
    (("###-##-####",), _BARE_CONTEXTS + _NATIONAL_ID_CONTEXTS),
    (("#########", "### ## ####"), _NATIONAL_ID_CONTEXTS),
    (
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        _BARE_CONTEXTS + _PHONE_CONTEXTS,
    ),
    (
        ("+# (###) ###-####", "+#-###-###-####", "+## ### ### ####"),
        _BARE_CONTEXTS + _PHONE_CONTEXTS,
    ),
    (("0## #### ####", "###-####", "##########", "0### #######"), _PHONE_CONTEXTS),
    (_DATE_FORMATS, _BIRTH_DATE_CONTEXTS),
    ((*_HASH_FORMATS, "#" + "*" * 23, "*" * 42 + "#="), _CREDENTIAL_CONTEXTS),
    (
        ("ghp_#" + "*" * 35, "sk-#" + "*" * 31, "AKIA^^^#^^^^#^^^^^^^"),
        _BARE_CONTEXTS + _CREDENTIAL_CONTEXTS,
    ),
)

# Negative examples: formats paired with the contexts in which they are not PII.
_NON_PII_FORMAT_GROUPS = (
    (
        ("1#:3#:0#", "#:#:#", "0#:1#:2#:##", "add::face::dead"),
        (*_BARE_CONTEXTS, "at {}", "ratio {}"),
    ),
    (("## @ #.##", "&&&&& @ ##.##"), _BARE_CONTEXTS + _AMOUNT_CONTEXTS),
    (
        ("#" * 9, "#" * 10, "#" * 12, "#" * 13, "#" * 14, "#" * 19),
        _BARE_CONTEXTS + _REFERENCE_CONTEXTS + _AMOUNT_CONTEXTS,
    ),
    (
        tuple(f"{card}?" for card in _CARD_FORMATS),
        _BARE_CONTEXTS * 3 + _REFERENCE_CONTEXTS,
    ),
    (("####-####-####", "###-###-####", "###-##-####"), _REFERENCE_CONTEXTS),
    (
        ("19## 19## 20## 20##", "19##-20##", "###-###", "##-##", "###-####"),
        (*_BARE_CONTEXTS, "pages {}"),
    ),
    (
        ("##.##", "###.####", "## ###", "## ### ###", "## ## ##", "###.###.###"),
        _BARE_CONTEXTS + _AMOUNT_CONTEXTS,
    ),
    (
        ("978-#-##-######-#", "978##########", "#####-####"),
        (*_BARE_CONTEXTS, "ISBN {}", "zip {}"),
    ),
    (
        ("#.#.#", "#.##.###", "##.##.##.###", "9##.###.##.###"),
        (*_BARE_CONTEXTS, "version {}"),
    ),
    (_DATE_FORMATS, (*_BARE_CONTEXTS, "released {}", "updated on {}", "date: {}")),
    (_HASH_FORMATS, _BARE_CONTEXTS + _DIGEST_CONTEXTS),
    (
        ("%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%", "#" * 24),
        (*_BARE_CONTEXTS, "uuid {}", 'id = "{}"'),
    ),
    (
        (
            "&&&&&/&&&&/20##/&&&&&",
            "&&&&&&_&&&&&_20##_v#",
            "&&&&-&&&&&-&&&&&&-##",
            "&" * 17 + "#",
        ),
        (*_BARE_CONTEXTS, "file {}.pdf", 'name = "{}"'),
    ),
)


def labelled_examples(spark: SparkSession, per_format_group: int = 100) -> DataFrame:
    """Generate sentences as `text`, with the `start` and `end` offsets of any PII in `spans`."""
    rng = random.Random(0)

    def generate_filler() -> str:
        lengths = rng.choices(range(2, 9), k=rng.randrange(6))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def generate_example(
        formats: tuple, contexts: tuple, is_pii: bool
    ) -> tuple[str, list[dict]]:
        value = "".join(
            rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
        )
        if value[-1] in "!?":
            error = rng.randrange(1, 10) if value[-1] == "?" else 0
            value = f"{value[:-1]}{(_luhn_check_digit(value) + error) % 10}"
        before, after = (
            f"{generate_filler()} {rng.choice(contexts)} {generate_filler()}".split(
                "{}"
            )
        )
        text = before + value + after
        spans = (
            [{"start": len(before), "end": len(before) + len(value)}] if is_pii else []
        )
        return text.upper() if rng.random() < 0.15 else text, spans

    rows = [
        generate_example(*group, groups is _PII_FORMAT_GROUPS)
        for groups in (_PII_FORMAT_GROUPS, _NON_PII_FORMAT_GROUPS)
        for group in groups
        for _ in range(per_format_group)
    ]
    return create_model_table(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )


def _luhn_check_digit(number: str) -> int:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        -sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
    )
