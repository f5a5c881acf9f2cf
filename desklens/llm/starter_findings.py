"""Labelled findings for bootstrapping a secret classifier until a team has triaged its own.

All data is synthetic: secrets are random characters in published token formats, and the negatives
are common false positives such as checksums, identifiers, URLs and placeholders.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from desklens.llm.kernels.candidates import VENDOR_PREFIXES

_SECRET_NAMES = (
    "access_key",
    "access_token",
    "api_key",
    "apiKey",
    "auth_token",
    "client_secret",
    "credentials",
    "db_password",
    "passwd",
    "password",
    "secret",
    "secret_key",
    "token",
)
_NON_SECRET_NAMES = (
    "build",
    "cache_key",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "public_key",
    "request_id",
    "revision",
    "sha256",
    "trace_id",
)
_DELIMITED_TEMPLATES = (
    '{} = "@"',
    "{} = '@'",
    '"{}": "@",',
    '--{} "@"',
    "<{0}>@</{0}>",
)
_ASSIGNMENT_TEMPLATES = (
    *_DELIMITED_TEMPLATES,
    "{}=@",
    "{}: @",
    "export {}=@",
    "--{} @",
)
_SECRET_PATHS = (".env", "deploy/credentials", "config/secrets.yaml")
_NON_SECRET_PATHS = (
    "",
    "blog/post.html",
    "docs/setup.md",
    "forum",
    "package-lock.json",
    "src/client.py",
    "tests/test_api.py",
    "web",
)
_HEX = string.hexdigits[:16]
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64_ALPHABET = _ALPHANUMERIC + "+/"


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text``, ``path``, ``start`` and ``is_secret``; half are secrets."""
    generator = _FindingGenerator(random.Random(seed), sorted(dictionary))
    rows = [generator.finding(is_secret=i % 2 == 0) for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator:
    """Builds findings from a template, a value and a path. The value replaces the first ``@``."""

    def __init__(self, rng: random.Random, dictionary: Sequence[str]):
        self._chance = rng
        self._dictionary = dictionary
        self._pick = rng.choice

    def finding(self, is_secret: bool) -> dict:
        template, value, path = self._secret() if is_secret else self._false_alarm()
        left, _, right = template.partition("@")
        prefix = " ".join(self._words(0, 5)) + self._pick(" \n") + left
        suffix = right + self._pick(" \n") + " ".join(self._words(0, 3))
        text = prefix + value + suffix
        return {
            "text": text,
            "path": path,
            "start": len(prefix),
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str, str]:
        path = self._pick(_SECRET_PATHS + _NON_SECRET_PATHS)
        match self._chance.randrange(12):
            case 0:
                key = self._private_key(self._characters(_BASE64_ALPHABET, 200, 900))
                return (
                    "@",
                    self._pick([key, key[: self._chance.randint(80, 230)]]),
                    path,
                )
            case 1 | 2:
                return (
                    self._pick(["@", self._assigned(_SECRET_NAMES)]),
                    self._vendor_token(),
                    path,
                )
            case 3:
                return "Authorization: Bearer @", self._random_token(), path
            case 4:
                return self._connection(), self._password(), path
            case 5:
                return (
                    "@",
                    self._characters(_BASE64_ALPHABET, 32, 64),
                    self._pick(_SECRET_PATHS),
                )
            case 6 | 7:
                return self._assigned(_SECRET_NAMES), self._password(), path
            case 8:
                value = self._pick(" ,;").join([self._password()[:8], self._password()])
                return self._assigned(_SECRET_NAMES, _DELIMITED_TEMPLATES), value, path
        return self._assigned(_SECRET_NAMES), self._random_token(), path

    def _false_alarm(self) -> tuple[str, str, str]:
        path = self._pick(_NON_SECRET_PATHS)
        number = str(self._chance.randrange(100))
        match self._chance.randrange(13):
            case 0:
                return "@", str(uuid.UUID(int=self._chance.getrandbits(128))), path
            case 1:
                return "@", "".join(map(str.title, self._words(4, 6))) + number, path
            case 2:
                return (
                    "https://example.@",
                    f"com/v{number}/" + "/".join(self._words(3, 5)),
                    path,
                )
            case 3:
                return (
                    self._pick(["@", "data:image/png;base64,@"]),
                    self._random_token(),
                    path,
                )
            case 4:
                return (
                    self._connection(),
                    self._placeholder(),
                    self._pick([path, *_SECRET_PATHS]),
                )
            case 5:
                return (
                    "@",
                    self._private_key(self._pick(["...", self._placeholder()])),
                    path,
                )
            case 6 | 7 | 8:
                template = self._assigned(_SECRET_NAMES)
                return template, self._placeholder(), self._pick([path, *_SECRET_PATHS])
            case 9:
                phrase = " ".join(self._words(2, 6)).capitalize()
                return self._assigned(_SECRET_NAMES, _DELIMITED_TEMPLATES), phrase, path
        template = self._pick(
            [
                self._assigned(_NON_SECRET_NAMES),
                f"{self._pick(_NON_SECRET_NAMES)} @",
                "@",
            ]
        )
        return template, self._random_token(), path

    def _words(self, min_count: int, max_count: int) -> list[str]:
        return self._chance.choices(
            self._dictionary, k=self._chance.randint(min_count, max_count)
        )

    def _characters(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._chance.choices(alphabet, k=self._chance.randint(min_len, max_len))
        )

    def _assigned(
        self, names: Sequence[str], templates: Sequence[str] = _ASSIGNMENT_TEMPLATES
    ) -> str:
        name = self._pick(names)
        return self._pick(templates).format(self._pick([name, name, name.upper()]))

    def _connection(self) -> str:
        scheme = self._pick(["https", "postgres", "redis"])
        user = self._pick(self._dictionary)
        return f"{scheme}://{user}:@@example.com"

    def _random_token(self) -> str:
        return self._characters(
            self._pick([_HEX, _HEX, _ALPHANUMERIC, _BASE64_ALPHABET]), 20, 64
        )

    def _vendor_token(self) -> str:
        prefix = self._pick(VENDOR_PREFIXES)
        if prefix.isupper():
            return prefix + self._characters(string.ascii_uppercase + "234567", 16, 16)
        return prefix + self._characters(_ALPHANUMERIC, 24, 60)

    def _password(self) -> str:
        return self._characters(
            self._pick([_ALPHANUMERIC, _ALPHANUMERIC + "!#%&*_"]), 8, 20
        )

    def _placeholder(self) -> str:
        name = self._pick(_SECRET_NAMES)
        length = self._chance.randint(8, 40)
        return self._pick(
            [
                f"your_{name}_here",
                f"<{name}>",
                f"${{{name.upper()}}}",
                f"settings.{name}",
                f"get_{name}()",
                self._pick("xX*0") * length,
                (self._pick(["1234567890", "0123456789abcdef"]) * 4)[:length],
                self._pick("_-").join(self._words(1, 3)),
                self._pick(["changeme", "example", "password", "redacted"]),
            ]
        )

    def _private_key(self, body: str) -> str:
        pem_label = self._pick(["", "EC ", "OPENSSH ", "RSA "]) + "PRIVATE KEY"
        return f"-----BEGIN {pem_label}-----\n{body}\n-----END {pem_label}-----"
