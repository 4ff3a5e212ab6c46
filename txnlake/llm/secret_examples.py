"""Synthetic labelled findings for bootstrapping a model when no reviewed findings are available.

All values are randomly generated at runtime; none is a real credential.
"""

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnlake.llm.secret_candidates import (
    HARMLESS_PATHS,
    HARMLESS_WORDS,
    SECRET_PATHS,
    SECRET_WORDS,
    find_candidates,
)
from txnlake.session import create_small_dataframe

# Words commonly used in placeholders and source code identifiers.
PROGRAM_WORDS = (
    "access",
    "account",
    "admin",
    "change",
    "client",
    "config",
    "context",
    "current",
    "database",
    "default",
    "dummy",
    "empty",
    "environ",
    "example",
    "false",
    "handler",
    "here",
    "hidden",
    "input",
    "insert",
    "manager",
    "none",
    "null",
    "optional",
    "password",
    "placeholder",
    "redacted",
    "replace",
    "request",
    "required",
    "response",
    "sample",
    "secret",
    "self",
    "service",
    "session",
    "settings",
    "string",
    "test",
    "token",
    "true",
    "undefined",
    "user",
    "value",
    "your",
)

_SETTING_NAMES = (
    "password",
    "passwd",
    "pwd",
    "DB_PASSWORD",
    "secret",
    "client_secret",
    "SECRET_KEY",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "access_key",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}"',
    "{}='{}'",
)

_HEX = "0123456789abcdef"
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_BASE_64 = _LETTERS_AND_DIGITS + "+/"


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    num_examples: int = 6000,
    seed: int = 0,
) -> DataFrame:
    """Generate about ``num_examples`` findings ``(kind, value, before, after, path, is_secret)``.

    Each value is surrounded by dictionary words. Random keys and passwords are labelled as secrets. Placeholders,
    identifiers, digests and ids are labelled as harmless.
    """
    generator = _ExampleGenerator(dictionary, seed)
    rows = []
    for i in range(num_examples):
        is_secret = i % 2 == 0
        template, value = generator.secret() if is_secret else generator.harmless()
        path = generator.path(SECRET_PATHS if is_secret else HARMLESS_PATHS)
        for candidate in find_candidates(
            f"{generator.words(6, ' ')} {template.replace('{}', value)} {generator.words(6, ' ')}"
        ):
            matches_value = value in candidate.value or candidate.value in value
            rows.append(
                (
                    candidate.kind,
                    candidate.value,
                    candidate.before,
                    candidate.after,
                    path,
                    is_secret and matches_value,
                )
            )
    schema = "kind string, value string, before string, after string, path string, is_secret boolean"
    return create_small_dataframe(spark, rows, schema)


class _ExampleGenerator(random.Random):
    """Generates random values, and context templates with a ``{}`` placeholder for the value."""

    def __init__(self, dictionary: Sequence[str], seed: int) -> None:
        super().__init__(seed)
        self._vocabularies = PROGRAM_WORDS, dictionary or PROGRAM_WORDS

    def secret(self) -> tuple[str, str]:
        match self.randrange(10):
            case 0 | 1 | 2:
                return self.choice(["{}", self._setting()]), self._issued(None)
            case 3:
                keyword_template = self.choice(SECRET_WORDS) + self.choice(
                    [" {}", " is {}"]
                )
                return keyword_template, self._characters(
                    self.choice([_HEX, _LETTERS_AND_DIGITS, _BASE_64]), 24, 64
                )
            case 4:
                return self._setting(), self._characters(
                    _LETTERS_AND_DIGITS + "!#%&*", 8, 20
                )
            case _:
                alphabet = self.choice(
                    [
                        _HEX,
                        _HEX,
                        _LETTERS_AND_DIGITS,
                        _LETTERS_AND_DIGITS.lower(),
                        _BASE_64,
                    ]
                )
                return self._setting(), self._characters(
                    alphabet, 10, self.choice([24, 64])
                )

    def harmless(self) -> tuple[str, str]:
        name = self.words(self.randint(1, 4), self.choice(["", "_", "-", "."]))
        match self.randrange(10):
            case 0:
                return self.choice(["{}", self._setting()]), self._issued(
                    self.choice(["X", "0", "EXAMPLE", "1234567"])
                )
            case 1 | 2 | 3 | 4:
                variants = [
                    name,
                    name,
                    name.upper(),
                    name.title(),
                    f"<{name}>",
                    f"${{{name.upper()}}}",
                    f"{name}()",
                ]
                return self._setting(), self.choice(
                    [*variants, self.choice("x*0.") * self.randint(6, 32)]
                )
            case 5 | 6:
                words = self.words(
                    self.randint(3, 7), self.choice(["", "", "_", "-", "/"])
                )
                return "{}", self.choice([words, words.upper(), words.title()])
            case _:
                digest = self._characters(_HEX, *[self.choice([32, 40, 64])] * 2)
                values = [
                    digest,
                    str(uuid.UUID(int=self.getrandbits(128))),
                    self._characters(_BASE_64, 20, 200),
                ]
                keyword_template = self.choice(HARMLESS_WORDS) + self.choice(
                    [" {}", ": {}"]
                )
                return self.choice(["{}", keyword_template]), self.choice(values)

    def words(self, count: int, separator: str) -> str:
        return separator.join(self.choices(self.choice(self._vocabularies), k=count))

    def path(self, preferred_dirs: Sequence[str]) -> str:
        directory = self.choice(
            [
                self.choice(preferred_dirs),
                self.choice(SECRET_PATHS + HARMLESS_PATHS),
                "src",
                "pages",
            ]
        )
        return f"{directory}/{self.words(1, '')}"

    def _setting(self) -> str:
        assignment = self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice(_SETTING_NAMES), "{}"
        )
        return self.choice(
            [
                *[assignment] * 6,
                "Authorization: Bearer {}",
                "https://user:{}@host.example",
            ]
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _issued(self, filler: str | None) -> str:
        """Generate a key in a provider's format: random, or a documentation-style placeholder repeating ``filler``."""

        def make_body(length: int, alphabet: str = _LETTERS_AND_DIGITS) -> str:
            return (
                (filler * length)[:length]
                if filler
                else self._characters(alphabet, length, length)
            )

        pem_body = "\n".join(
            make_body(64, _BASE_64) for _ in range(self.randint(1, 12))
        )
        return self.choice(
            [
                *[
                    "AKIA"
                    + make_body(
                        16,
                        string.ascii_uppercase + self.choice(["234567", string.digits]),
                    )
                ]
                * 2,
                self.choice(["ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"])
                + make_body(self.randint(36, 48)),
                f"eyJ{make_body(33)}.eyJ{make_body(60)}.{make_body(43)}",
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
            ]
        )
