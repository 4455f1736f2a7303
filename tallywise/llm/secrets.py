"""Detect credentials in text with a keyword prefilter, patterns anchored at its hits, and checksum validation.

A single Aho-Corasick automaton holds the keywords of all rules and scans each text once. It scans a normalised copy
that is case-folded and maps all hex digits to one symbol, so "sixteen hex digits" is an ordinary keyword. A rule's
regular expression runs on the original text, and only where one of its keywords starts. No shuffle is needed.
"""

import heapq
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_FOLD_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Every match of `pattern` that passes `validate` must start with one of `keywords`.

    Matches of one rule are leftmost and do not overlap; one that fails `validate` is dropped but still consumed.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    validate: Callable[[re.Match], bool] = bool


def token_checksum(body: str) -> str:
    """Return a token's checksum suffix: the CRC-32 of its random part, encoded as six base-62 digits."""
    crc = zlib.crc32(body.encode())
    return "".join(BASE62[crc // 62**exponent % 62] for exponent in reversed(range(6)))


def _make_checksum_rule(kind: str, *prefixes: str) -> SecretRule:
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(prefixes)})([A-Za-z0-9]{{30}})([A-Za-z0-9]{{6}})(?![A-Za-z0-9])"
    return SecretRule(
        kind, prefixes, pattern, lambda match: token_checksum(match[1]) == match[2]
    )


# Secrets that are detected by pattern and length alone.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)
# Adds the published token formats of a code host and a package registry, and PEM private keys.
DEFAULT_RULES = (
    *PATTERN_RULES,
    _make_checksum_rule("code_host_token", "ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    _make_checksum_rule("registry_token", "npm_"),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
    ),
)


class SecretScanner:
    """Scans text using the keyword automaton and compiled patterns of a set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.matchers = [re.compile(rule.pattern, re.ASCII).match for rule in rules]
        self.automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            for keyword in map(_fold_to_ascii, rule.keywords):
                _, existing_ids = self.automaton.get(keyword, (0, ()))
                self.automaton.add_word(
                    keyword, (len(keyword), (*existing_ids, rule_id))
                )
        self.automaton.make_automaton()
        self.longest_keyword = self.automaton.get_stats()["longest_word"]

    def findings(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for every secret, sorted by start offset and then by rule order."""
        matches = []
        consumed_until = [0] * len(self.rules)
        for start, rule_ids in self._hits(text):
            for rule_id in rule_ids:
                if start >= consumed_until[rule_id] and (
                    match := self.matchers[rule_id](text, start)
                ):
                    consumed_until[rule_id] = match.end()
                    if self.rules[rule_id].validate(match):
                        matches.append((start, rule_id, match.end()))
        return [
            (self.rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redacted(self, text: str, mask: str) -> str:
        """Return the text with each secret replaced by `mask`. Overlapping secrets share one mask."""
        segments, cursor = [], 0
        for _, start, end in self.findings(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    def _hits(self, text: str) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield the start offset and rule ids of every keyword hit, sorted by start offset.

        The automaton reports hits by end offset, and a hex dump has a hit at every position, so only hits that a
        longer keyword could still precede are buffered.
        """
        heap = []
        for end_index, (length, rule_ids) in self.automaton.iter(_fold_to_ascii(text)):
            heapq.heappush(heap, (end_index + 1 - length, rule_ids))
            while heap and heap[0][0] <= end_index + 1 - self.longest_keyword:
                yield heapq.heappop(heap)
        yield from sorted(heap)


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return `doc_id` and `findings`, an array of (kind, start, end) in code points, with the end exclusive.

    Each input row produces one output row, including duplicates and null ids. Null and empty texts have no findings.
    Empty input returns no rows, and other columns are ignored. Each text is scanned in full by a single task.
    """
    findings = _apply_scanner_udf(
        rules, lambda scanner, text: scanner.findings(text or ""), FINDINGS_TYPE
    )
    return documents.select("doc_id", findings.alias("findings"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret in `text` with `mask`, preserving all rows and columns. A null text stays null.

    If an `n_chars` column exists, it is set to the new length of each text that changed.
    """
    redacted = _apply_scanner_udf(
        rules, lambda scanner, text: text and scanner.redacted(text, mask), pa.string()
    )
    updates = {"text": redacted}
    if "n_chars" in documents.columns:
        length = F.length(redacted).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(redacted != col("text"), length).otherwise(
            col("n_chars")
        )
    return documents.withColumns(updates)


def _apply_scanner_udf(
    rules: Sequence[SecretRule],
    func: Callable[[SecretScanner, str | None], object],
    return_type: pa.DataType,
) -> Column:
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array([func(scanner, text.as_py()) for text in texts], return_type)

    return arrow_udf(scan_batches, from_arrow_type(return_type))("text")


def _fold_to_ascii(text: str) -> str:
    """Map each code point to one ASCII character, so offsets in the folded text match those in the original."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")
