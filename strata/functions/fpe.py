"""Format-preserving tokens: deterministic, reversible and of equal length.

An all-digit value maps to digits of the same length; other text made only of
the 95 printable ASCII characters maps to text of the same length over those
characters, never all digits and never one of the pass-through values (so the
inverse knows which alphabet to use). Any other character gives NULL.

The cipher is a balanced Feistel network with modular addition (the FF1
construction) whose round function is HMAC-SHA256 under the token key, with
the alphabet, length and round in the message. Tokens that fall outside the
allowed set are walked along the permutation's cycle until one is allowed.

Spark has no built-in keyed permutation, so this runs in an Arrow-batched
pandas UDF. The different values of a batch that share alphabet and length go
through the rounds together, as an array of digits; only the hash of a round is
computed value by value.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.masking import PASS_THROUGH
from strata.session import ship_with_tasks

#: The alphabets, in the order of their characters' codes: digits, and printable ASCII from space to '~'.
DIGITS, PRINTABLE = "0123456789", "".join(map(chr, range(32, 127)))
ROUNDS = 10


def low_digits(streams: np.ndarray, radix: int, count: int) -> np.ndarray:
    """The last ``count`` digits of big-endian numbers (rows of 32-bit words) in another radix."""
    at_once = 9 if radix == 10 else 4  # digits that one 32-bit remainder can hold
    words = streams.astype(np.uint64).T.copy()
    out = np.zeros((len(streams), count + at_once), np.int64)
    for end in range(count, 0, -at_once):
        left = np.zeros(len(streams), np.uint64)
        for word in words:
            value = (left << np.uint64(32)) | word
            word[:] = value // np.uint64(radix**at_once)
            left = value - word * np.uint64(radix**at_once)
        for place in range(end + at_once - 1, end - 1, -1):
            out[:, place], left = left % np.uint64(radix), left // np.uint64(radix)
    return out[:, at_once:]


class FormatPreservingCipher:
    """Keyed permutation of fixed-length strings over an alphabet."""

    def __init__(self, key: str):
        if not key:
            raise ValueError("a token key is required")
        raw = key.encode("utf-8")
        if len(raw) > 64:
            raw = hashlib.sha256(raw).digest()
        raw = raw.ljust(64, b"\x00")
        # HMAC-SHA256 with the states after the inner and the outer key computed once.
        self._inner = hashlib.sha256(bytes(b ^ 0x36 for b in raw))
        self._outer = hashlib.sha256(bytes(b ^ 0x5C for b in raw))

    def _macs(self, messages: list[bytes]) -> bytes:
        start, finish, out = self._inner.copy, self._outer.copy, []
        for message in messages:
            inner, outer = start(), finish()
            inner.update(message)
            outer.update(inner.digest())
            out.append(outer.digest())
        return b"".join(out)

    def _round(self, alphabet: str, length: int, i: int, half: np.ndarray, width: int) -> np.ndarray:
        """What round ``i`` adds to the other half, as ``width`` digits for each row."""
        first, radix = ord(alphabet[0]), len(alphabet)
        prefix, text = f"{radix}|{length}|{i}|".encode(), (half + first).astype(np.uint8).tobytes()
        size, need = half.shape[1], ((radix**width).bit_length() + 7) // 8 + 16
        halves = [prefix + text[k * size : (k + 1) * size] for k in range(len(half))]
        blocks = [self._macs([h + n.to_bytes(4, "big") for h in halves]) for n in range(-(-need // 32))]
        return low_digits(np.hstack([np.frombuffer(b, ">u4").reshape(len(half), 8) for b in blocks]), radix, width)

    def _permute(self, rows: np.ndarray, alphabet: str, inverse: bool) -> np.ndarray:
        length, radix = rows.shape[1], len(alphabet)
        a, b = rows[:, : length // 2], rows[:, length // 2 :]
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            known, changed = (a, b) if inverse else (b, a)
            added = self._round(alphabet, length, i, known, changed.shape[1])
            total, carry = changed - added if inverse else changed + added, 0
            for place in reversed(range(total.shape[1])):
                carry, total[:, place] = np.divmod(total[:, place] + carry, radix)
            a, b = (total, known) if inverse else (known, total)
        return np.hstack([a, b])

    def _texts(self, rows: np.ndarray, alphabet: str) -> list[str]:
        size, text = rows.shape[1], (rows + ord(alphabet[0])).astype(np.uint8).tobytes().decode("ascii")
        return [text[k : k + size] for k in range(0, len(text), size)]

    def apply(self, values: Iterable[str | None], inverse: bool = False) -> dict[str | None, str | None]:
        """The token of every different value, or with ``inverse`` the value of every token."""
        found: dict[str | None, str | None] = {}
        groups: dict[tuple, list[str]] = {}
        for value in dict.fromkeys(values):
            if value is None or value in PASS_THROUGH:
                found[value] = value
            elif not value.isascii() or not value.isprintable():
                found[value] = None
            else:
                groups.setdefault((DIGITS if value.isdigit() else PRINTABLE, len(value)), []).append(value)
        for (alphabet, length), members in groups.items():
            rows = np.frombuffer("".join(members).encode("ascii"), np.uint8).reshape(-1, length).astype(np.int64) - ord(alphabet[0])
            while members:
                rows = self._permute(rows, alphabet, inverse)
                texts = self._texts(rows, alphabet)
                # A text that would read as digits or pass through walks on to the next one of its cycle.
                going = [k for k, t in enumerate(texts) if alphabet is PRINTABLE and (t.isdigit() or t in PASS_THROUGH)]
                found.update((v, t) for v, t in zip(members, texts, strict=True))
                rows, members = rows[going], [members[k] for k in going]
        return found

    def encrypt(self, value: str | None) -> str | None:
        return self.apply([value])[value]

    def decrypt(self, token: str | None) -> str | None:
        return self.apply([token], inverse=True)[token]


def _udf(key: str, inverse: bool):
    FormatPreservingCipher(key)  # fail on the driver, before running, on a missing key
    ship_with_tasks(sys.modules[__name__])

    @F.arrow_udf("string")
    def apply(values: pa.Array) -> pa.Array:
        texts = values.to_pylist()
        found = FormatPreservingCipher(key).apply(texts, inverse)
        return pa.array([found[text] for text in texts], pa.string())

    return apply


def tokenize(value: Column, key: str) -> Column:
    """Format-preserving token of ``value``."""
    return _udf(key, inverse=False)(value.cast("string"))


def detokenize(token: Column, key: str) -> Column:
    """Clear value of a format-preserving token."""
    return _udf(key, inverse=True)(token.cast("string"))


def _prefix_apply(value: Column, n: int, fn) -> Column:
    text = value.cast("string")
    if n <= 0:
        return fn(text)
    whole = F.length(text) <= F.lit(n)
    # One UDF call per row: choose what to transform first, then append the tail.
    head = F.when(whole, text).otherwise(F.substring(text, 1, n))
    tail = F.when(whole, F.lit("")).otherwise(F.substring(text, n + 1, 1 << 30))
    return F.concat(fn(head), tail)


def tokenize_prefix(value: Column, key: str, n: int) -> Column:
    """Tokenise the first ``n`` characters and keep the tail clear.

    With ``n`` 0 or at least the length the whole value is tokenised.
    """
    return F.when(value.cast("string").isin(*PASS_THROUGH), value.cast("string")).otherwise(
        _prefix_apply(value, n, lambda c: tokenize(c, key))
    )


def detokenize_prefix(token: Column, key: str, n: int) -> Column:
    return F.when(token.cast("string").isin(*PASS_THROUGH), token.cast("string")).otherwise(
        _prefix_apply(token, n, lambda c: detokenize(c, key))
    )
