"""Labelled findings for training the secret scanner until reviewed findings are available.

All examples are synthetic: random strings in publicly documented credential formats, plus common
false positives, each placed in the contexts where it typically appears.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    pmod,
    size,
    split,
    transform,
)

from taxiway.functions.columns import map_value

# In the templates below, each of these wildcards is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase + "234567",
    "@": string.ascii_letters + string.digits,
    "~": string.ascii_letters + string.digits + "+/",
    "?": string.ascii_lowercase,
    "&": string.ascii_uppercase,
}

_PROVIDER_TOKENS = (
    "AKIA" + "^" * 16,
    "ASIA" + "^" * 16,
    # About 1 in 30 key IDs has no digits, so only its entropy distinguishes it from a placeholder.
    "AKIA" + "&" * 16,
    "ASIA" + "&" * 16,
    "ghp_" + "@" * 36,
    "glpat-" + "@" * 20,
    "xoxb-" + "#" * 12 + "-" + "@" * 24,
    "sk_live_" + "@" * 24,
    "AIza" + "@" * 35,
    "eyJ" + "@" * 33 + ".eyJ" + "@" * 60 + "." + "@" * 43,
    "-----BEGIN PRIVATE KEY-----\n"
    + ("~" * 64 + "\n") * 3
    + "-----END PRIVATE KEY-----",
)
_COMMENTED_PRIVATE_KEYS = tuple(
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\n"
    + f"Comment: {comment}\n" * n_lines
    + "~" * 64
    for comment in (
        "???? ?? ????? ??? " * 4,
        "this is the test key of ??????",
        "=" * 30,
    )
    for n_lines in (1, 12)
)
_HEX_STRINGS = tuple("%" * length for length in (16, 18, 20, 24, 32, 40, 64))
_RANDOM_STRINGS = (
    *_HEX_STRINGS,
    "@" * 16,
    "@" * 24,
    "@" * 32,
    "^" * 26,
    "~" * 40,
    "~" * 43 + "=",
)
_PASSWORDS = (
    "@" * 8,
    "@" * 12,
    "??????##!",
    "@@@@@!@@@@@",
    "????####??",
    "%" * 12,
    "Summer####!",
)
_QUOTED_PASSWORDS = ("@@@@@@,@@@;(@)", "@@@@ @@@@@ @@@@@@", "@@(@@@#@@)@@", "@#@;@@@@@")
_SHORT_PASSWORDS = (
    "??????#",
    "?????#",
    "????##",
    "???###",
    "@@#@@@@",
    "?#@@@",
    "S???#!",
    "?#Q?",
)
_PUNCTUATED_PASSWORDS = (
    "@#@(@@@@@@@@",
    "@@@@@@@@,#@@",
    "@#;@@@@@)@@",
    "????(##)??!",
    "@@#@)@@",
)
_PLAIN_PASSWORDS = (
    *("?" * n for n in (8, 10, 14, 19, 25)),
    *("#" * n for n in (4, 6, 8, 10, 12)),
)
_WORD_BASED_PASSWORDS = (
    "B?????H????##",
    "T??????_####",
    "M????-??????-##",
    "????_????##",
    "P#??w#??!",
)
_WEAK_PASSWORDS = ("Password#!", "Password####!", "Admin###!", "Welcome#!", "Secret##!")
_PASSPHRASES = (
    "??????? ????? ??????? ??????",
    "????? ?????? ????",
    "???? ?????? ????? ????? ##",
)
_MIXED_PASSWORDS = _PASSWORDS + _SHORT_PASSWORDS + _WORD_BASED_PASSWORDS
_DUMMY_PASSWORDS = ("test###", "secret###", "testpass#", "admin###")
_MESSAGES = (
    *(
        "Enter your password",
        "Password is required.",
        "The token has expired, sign in again",
    ),
    *(
        "???? is ???????",
        "S??????? the ?????.",
        "C?????? password",
        "M??? be ?????, ??? (????)",
    ),
)
_VARIABLES = (
    "?????_??????",
    "????.??????_???",
    "???_????????:",
    "DB_PASSWORD",
    "??????[??]",
)
_WORDS = ("????", "??????", "?" * 8, "?" * 11, "?????????.", "???????,", "P???????")
_QUANTITIES = (
    *("###", "####", "#####", "#00", "##00", "#,###"),
    *("##/##", "##:##", "####-##-##", "#,###m", "#.#kg", "##C", "##?????", "##-???"),
)
_ALGORITHM_NAMES = (
    "RSA####",
    "AES###",
    "ed25519",
    "SHA-###",
    "base64",
    "PBKDF2",
    "UTF-8",
    "argon2id",
)
_CONFIG_VALUES = (
    *(
        "##",
        "####",
        "######",
        "??????",
        "utf8",
        "sha256",
        "HS256",
        "v#",
        "X-Api-Key",
        "##m",
    ),
    *(
        "/run/secrets/????",
        "~/.ssh/id_?????",
        "https://??????.org/oauth#/token",
        "??????.pem",
    ),
)
_LITERALS = tuple(
    "None null true False nil str String int 0 1 -1 ## *** ... xxx $1 $PW TODO".split()
)
_SHORT_VALUES = (
    *_LITERALS,
    *(
        "{}",
        "[]",
        "{",
        "?",
        "??",
        "???",
        "????",
        "?????",
        "????.",
        "S????",
        "?[#]",
        "?.???",
    ),
)
_FUNCTION_CALLS = (
    "???(?????)",
    "get_token(????)",
    "?????.????(???,??)",
    "str(self.????)",
    "(?,?)",
)
_UUID = "-".join("%" * length for length in (8, 4, 4, 4, 12))
_PLACEHOLDERS = (
    *"changeme password123 your_api_key_here YOUR_TOKEN_HERE REDACTED undefined required".split(),
    *"${DB_PASSWORD} $API_TOKEN <your-secret> {{secret}} os.environ config.api_key".split(),
    *"self.password getPassword request.token example_secret_value not-a-real-key".split(),
    *("x" * 12, "X" * 32, "*" * 8, "0" * 32, "AKIA" + "X" * 16, "ghp_" + "x" * 36),
)
_DOC_EXAMPLE_KEYS = ("AKIA" + "^" * 9 + "EXAMPLE", "~" * 30 + "EXAMPLEKEY")
_IDENTIFIERS = (
    *"getUserAccountById# HttpRequestHandlerFactory base64EncodedString x86_64-linux-gnu".split(),
    *"DEFAULT_TIMEOUT_## src/main/java/App# test_read_file_v# parseJsonResponse".split(),
    *(
        "report_####_##_##_final",
        "org/docs/page/####",
        "??????????????????#",
        "?????????S???????",
    ),
    *("#" * 16, "#" * 19, "####-##-##T######", "####-####-####-####", _UUID),
)

# Prefixes: the text immediately before a value.
_UNSPACED_PASSWORD_PREFIXES = (
    "password=",
    "pwd=",
    "DB_PASSWORD=",
    "SMTP_PASS=",
    "--passwd ",
    "PWD_2=",
)
_QUOTED_PASSWORD_PREFIXES = (
    'password = "',
    '"password": "',
    'passphrase => "',
    'pwd: String = "',
)
_SPACED_PASSWORD_PREFIXES = (
    "passwd: ",
    "password        = ",
    "Password: ",
    "userPass:\n    ",
)
_KEY_PREFIXES = (
    *(
        "secret: ",
        'token = "',
        "token=",
        "api_key=",
        '"apiKey": "',
        "export SECRET_KEY='",
    ),
    *(
        "client_secret = ",
        "token := ",
        "/v1?api_key=",
        "TOKEN_STAGING=",
        "--token ",
        "key=",
    ),
)
_PASSWORD_PREFIXES = (
    *_UNSPACED_PASSWORD_PREFIXES,
    *_SPACED_PASSWORD_PREFIXES,
    "password == ",
)
_SECRET_PREFIXES = (
    *_PASSWORD_PREFIXES,
    *_KEY_PREFIXES,
    'password = "',
    "'password' => '",
)
_METADATA_PREFIXES = (
    *(
        "token_type: ",
        "key_size=",
        "PASSWORD_FILE=",
        "tokenCount = ",
        "auth_url: ",
        "--key-file ",
    ),
    *("password_length: ", 'secret_name = "', "pass_rate: ", "TOKEN_TTL=", "key_id: "),
)
_STATEMENT_PREFIXES = (
    *(
        "the password is ",
        "password ",
        "ENV DB_PASS ",
        "requirepass ",
        "password was: ",
    ),
    *(
        "curl -u admin:",
        "mysql -u root -p",
        "sshpass -p ",
        "contraseña: ",
        "**Password:** ",
    ),
)
_QUOTED_STATEMENT_PREFIXES = (
    "IDENTIFIED BY '",
    "WITH PASSWORD '",
    "name='smtpPassword' value='",
)
_CALL_PREFIXES = (
    "define('DB_PASSWORD', '",
    "setPassword('",
    "get('api_key', '",
    "addToken('",
)
_AUTH_HEADER_PREFIXES = ("Authorization: Basic ", '"authorization": "Bearer ')
_HEADING_PREFIXES = (
    "Pass: ",
    "a day pass: ",
    "Token: ",
    "Secret: ",
    "the key: ",
    "Key: ",
)
_URL_PREFIXES = ("postgres://admin:", "https://deploy:", "redis://:")
_OTHER_SECRET_PREFIXES = ("Authorization: Bearer ", "my api key is ", "use the token ")
_DIGEST_PREFIXES = (
    *(
        "commit ",
        "sha256: ",
        "md5=",
        'checksum = "',
        "revision ",
        '"id": "',
        "request_id=",
    ),
    *("etag: ", "uuid ", "digest ", "fixed in ", "cache_key=", "public_key = "),
)
_GENERIC_PREFIXES = ("", "(", '"', "see ", "value = ", "name: ")

_PATHS = (
    "",
    "web",
    "src/app.py",
    ".env",
    "config/prod.yml",
    "deploy.sh",
    "README.md",
    "main.js",
)
_SAMPLE_PATHS = (
    "tests/test_auth.py",
    "docs/guide.md",
    "examples/demo.js",
    "fixtures/user.json",
)
_CONTEXT_SNIPPETS = (
    *(
        "",
        "the",
        "and then",
        "de la",
        "import os",
        "}",
        "???? ?????",
        "??????.",
        "??, ???",
    ),
    *("do not commit", "we hash", "in public"),
)

# Each spec is (is_secret, prefixes, value templates, suffix, paths).
_EXAMPLE_SPECS = (
    (True, _GENERIC_PREFIXES, _PROVIDER_TOKENS + _COMMENTED_PRIVATE_KEYS, "", _PATHS),
    (
        True,
        _SECRET_PREFIXES + _GENERIC_PREFIXES,
        _PROVIDER_TOKENS,
        "",
        _PATHS + _SAMPLE_PATHS,
    ),
    (True, _SECRET_PREFIXES, _RANDOM_STRINGS, "", _PATHS),
    (
        True,
        _SECRET_PREFIXES + _OTHER_SECRET_PREFIXES * 3,
        (*_RANDOM_STRINGS, _UUID),
        "",
        _PATHS,
    ),
    (True, _SECRET_PREFIXES, _PASSWORDS, "", _PATHS),
    (True, _SECRET_PREFIXES, _SHORT_PASSWORDS + _PUNCTUATED_PASSWORDS, "", _PATHS),
    (
        True,
        _SECRET_PREFIXES,
        _PASSWORDS + _WORD_BASED_PASSWORDS * 2,
        "",
        _PATHS + _SAMPLE_PATHS * 2,
    ),
    (True, _UNSPACED_PASSWORD_PREFIXES, _PLAIN_PASSWORDS, "", _PATHS),
    (True, _SPACED_PASSWORD_PREFIXES, _PLAIN_PASSWORDS, "\n", _PATHS),
    (True, _QUOTED_PASSWORD_PREFIXES, _PLAIN_PASSWORDS + _PASSPHRASES * 3, '"', _PATHS),
    (
        True,
        (*_QUOTED_PASSWORD_PREFIXES, 'env["SECRET"] = "'),
        _QUOTED_PASSWORDS,
        '"',
        _PATHS,
    ),
    (True, ("<password>", "<apiKey>"), _PASSWORDS + _RANDOM_STRINGS, "</", _PATHS),
    (
        True,
        _URL_PREFIXES,
        _PASSWORDS + _SHORT_PASSWORDS + _PLAIN_PASSWORDS,
        "@host/db",
        _PATHS,
    ),
    (True, _STATEMENT_PREFIXES, _MIXED_PASSWORDS, "", _PATHS),
    (
        True,
        _QUOTED_STATEMENT_PREFIXES + _CALL_PREFIXES,
        _MIXED_PASSWORDS + _RANDOM_STRINGS,
        "'",
        _PATHS,
    ),
    (True, _AUTH_HEADER_PREFIXES, (*_RANDOM_STRINGS, "@" * 23 + "="), "", _PATHS),
    (True, _PASSWORD_PREFIXES, _WEAK_PASSWORDS + _MIXED_PASSWORDS, "\n", _PATHS),
    (
        False,
        _CALL_PREFIXES,
        _WORDS + _VARIABLES + _LITERALS + _ALGORITHM_NAMES,
        "'",
        _PATHS,
    ),
    (
        False,
        _STATEMENT_PREFIXES + _AUTH_HEADER_PREFIXES + _CALL_PREFIXES,
        _PLACEHOLDERS,
        "",
        _PATHS,
    ),
    (False, _HEADING_PREFIXES, _QUANTITIES, " of", _PATHS),
    (
        False,
        (*_HEADING_PREFIXES, "a password is ", "password "),
        _ALGORITHM_NAMES,
        " of",
        _PATHS,
    ),
    (False, _PASSWORD_PREFIXES, _PLACEHOLDERS + _LITERALS + _VARIABLES, "\n", _PATHS),
    (
        False,
        ("postgres://user:",),
        ("password", "changeme", "${DB_PASSWORD}"),
        "@host",
        _PATHS,
    ),
    (False, _SECRET_PREFIXES, _PLACEHOLDERS, "", _PATHS + _SAMPLE_PATHS),
    (False, _SECRET_PREFIXES, _VARIABLES, "", _PATHS + _SAMPLE_PATHS),
    (False, _SECRET_PREFIXES, _SHORT_VALUES + _FUNCTION_CALLS * 2, "", _PATHS),
    (False, _QUOTED_PASSWORD_PREFIXES, _MESSAGES, '"', _PATHS + _SAMPLE_PATHS),
    (
        False,
        _SECRET_PREFIXES + _GENERIC_PREFIXES,
        _DOC_EXAMPLE_KEYS + _PLACEHOLDERS[-2:],
        "",
        _PATHS,
    ),
    (False, _SECRET_PREFIXES, _DUMMY_PASSWORDS, "", _SAMPLE_PATHS),
    (False, (*_KEY_PREFIXES, "the key: ", "password == "), _WORDS, "", _PATHS),
    (False, _SPACED_PASSWORD_PREFIXES, _WORDS, " of", _PATHS),
    (False, _METADATA_PREFIXES, _CONFIG_VALUES, "", _PATHS),
    (
        False,
        ("dummy_token = ", "fake_password=", "example key: "),
        _RANDOM_STRINGS,
        "",
        _PATHS,
    ),
    (
        False,
        _DIGEST_PREFIXES + _GENERIC_PREFIXES,
        (*_RANDOM_STRINGS, _UUID),
        "",
        _PATHS + _SAMPLE_PATHS,
    ),
    (False, _GENERIC_PREFIXES, _IDENTIFIERS, "", _PATHS + _SAMPLE_PATHS),
)


def generate_synthetic_findings(spark: SparkSession, count: int = 10_500) -> DataFrame:
    """Generate deterministic synthetic findings with ``path``, ``excerpt`` and ``is_secret``."""
    spec_index = col("id") % len(_EXAMPLE_SPECS)
    labels, prefixes, templates, suffixes, paths = zip(*_EXAMPLE_SPECS, strict=True)

    def pick_for_spec(options: Sequence[Sequence[str]], seed: str) -> Column:
        return _pick_by_hash(
            map_value(spec_index, dict(enumerate(map(_string_array_literal, options)))),
            seed,
        )

    excerpt = concat(
        _fill_template(
            _pick_by_hash(_string_array_literal(_CONTEXT_SNIPPETS), "before"), "before"
        ),
        lit(" "),
        pick_for_spec(prefixes, "lead"),
        _fill_template(pick_for_spec(templates, "value"), "value"),
        map_value(spec_index, dict(enumerate(suffixes))),
        lit(" "),
        _fill_template(
            _pick_by_hash(_string_array_literal(_CONTEXT_SNIPPETS), "after"), "after"
        ),
    )
    return spark.range(count).select(
        pick_for_spec(paths, "path").alias("path"),
        excerpt.alias("excerpt"),
        map_value(spec_index, dict(enumerate(labels))).alias("is_secret"),
    )


def _string_array_literal(options: Sequence[str]) -> Column:
    return split(lit("\t".join(options)), "\t")


def _pick_by_hash(options: Column, seed: str, *salt: Column) -> Column:
    return options[pmod(F.hash("id", lit(seed), *salt), size(options))]


def _fill_template(template: Column, seed: str) -> Column:
    def replace_wildcard(char: Column, position: Column) -> Column:
        alphabets = {
            wildcard: _string_array_literal(alphabet)
            for wildcard, alphabet in _ALPHABETS.items()
        }
        return _pick_by_hash(map_value(char, alphabets, array(char)), seed, position)

    return array_join(transform(split(template, ""), replace_wildcard), "")
