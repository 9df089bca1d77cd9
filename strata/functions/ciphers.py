"""Reversible column encryption with AES, as built-in Spark expressions.

Spark's ``aes_encrypt`` offers GCM, CBC and ECB. The other standard modes are
built from them without leaving the JVM:

* OFB: the keystream is the CBC encryption of zero blocks under the IV;
* CTR: the keystream is the ECB encryption of the counter blocks;
* CFB with 8-bit segments: encryption shifts each ciphertext byte into the
  register, one ECB call per byte; decryption knows all registers in advance
  and encrypts them in one call;
* the keystream is XORed with the data seven bytes at a time.

Random bytes come from ``aes_encrypt`` itself, which draws them from a secure
random source; each row's are bound once through a lambda so the same value
feeds the keystream and the token.

These modes have no room for a tag, so the IV proves the token: its second half
is a keyed digest of the value and of the random first half. Any standard
implementation can decrypt a token, and an altered one is recognised.

The key is derived once per job on the driver: PBKDF2-HMAC-SHA256 of the
passphrase and salt, 1036 rounds, 32 bytes. Tokens are text:

* GCM: hex(ciphertext) | hex(nonce) | hex(tag)
* CBC, OFB, CFB: hb(ciphertext) | hb(iv)
* CTR: hb(ciphertext) | start counter | hb(nonce)
* deterministic: hex(iv + ciphertext), the IV a keyed function of the value

where hb(x) is the lower-case hex of the base64 text of x. Every decryption
gives NULL for a malformed or altered token. '', 'NI' and 'null' pass through both ways.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.masking import with_pass_through

# PBKDF2 rounds and key length of the cipher key derivation.
KDF_ROUNDS = 1036
KEY_BYTES = 32
PASSPHRASE_LENGTHS = (16, 24, 32)

MODES = ("aes_gcm", "aes_cbc", "aes_ofb", "aes_cfb", "aes_ctr", "aes_det")


def check_passphrase(passphrase: str | None) -> None:
    if passphrase is None or len(passphrase) not in PASSPHRASE_LENGTHS:
        raise ValueError("the cipher passphrase must have 16, 24 or 32 characters")


def derive_key(passphrase: str | None, salt: str) -> bytes:
    """The AES key: PBKDF2-HMAC-SHA256(passphrase, salt), run once per job."""
    check_passphrase(passphrase)
    return hashlib.pbkdf2_hmac("sha256", passphrase.encode("utf-8"), salt.encode("utf-8"), KDF_ROUNDS, KEY_BYTES)


def _key(key: bytes) -> Column:
    return F.lit(bytearray(key))


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn``."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _hex(b: Column) -> Column:
    return F.lower(F.hex(b))


def _hb(b: Column) -> Column:
    """Lower-case hex of the base64 text of ``b`` (without line breaks)."""
    return F.lower(F.hex(F.regexp_replace(F.base64(b), r"[\r\n]", "")))


def _unhb(s: Column) -> Column:
    return F.try_to_binary(F.unhex(s).cast("string"), F.lit("base64"))


def _plain(value: Column) -> Column:
    return F.encode(value.cast("string"), "UTF-8")


def _text(b: Column) -> Column:
    """Bytes as UTF-8 text, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def _blocks(n_bytes: Column) -> Column:
    return F.ceil(n_bytes / F.lit(16)).cast("int")


def _zeros(n: Column) -> Column:
    return F.unhex(F.repeat(F.lit("00"), n))


def _xor(data: Column, stream: Column) -> Column:
    """XOR of ``data`` with the first bytes of ``stream``, in groups of up to seven bytes (14 hex digits)."""
    d = F.regexp_extract_all(F.hex(data), F.lit(".{1,14}"), 0)
    s = F.hex(stream)

    def group(x: Column, i: Column) -> Column:
        other = F.substring(s, i * 14 + 1, F.length(x))
        v = F.conv(x, 16, 10).cast("bigint").bitwiseXOR(F.conv(other, 16, 10).cast("bigint"))
        return F.lpad(F.hex(v), F.length(x), F.lit("0"))

    return F.unhex(F.array_join(F.transform(d, group), ""))


def _first_byte(b: Column) -> Column:
    return F.conv(F.hex(F.substring(b, 1, 1)), 16, 10).cast("int")


def _byte(i: Column) -> Column:
    return F.unhex(F.lpad(F.hex(i), 2, "0"))


def _random(plain: Column, key: bytes, size: int) -> Column:
    """Secure random bytes for each row: the start of the IV that ``aes_encrypt`` draws in CBC mode.

    It encrypts the row's own value, because Spark evaluates a call on constants
    once for all rows.
    """
    return F.substring(F.aes_encrypt(plain, _key(key), F.lit("CBC")), 1, size)


def _proof(random: Column, plain: Column, key: bytes, size: int) -> Column:
    """A keyed digest of a value and its random bytes: AES under a sub-key of their SHA-256."""
    digest = F.substring(F.unhex(F.sha2(F.concat(random, plain), 256)), 1, 16)
    proof_key = hashlib.sha256(key + b"|iv-proof").digest()
    return F.substring(F.aes_encrypt(digest, _key(proof_key), F.lit("ECB"), F.lit("PKCS")), 1, size)


def _with_proven_iv(plain: Column, key: bytes, token) -> Column:
    """``token(iv)`` for an IV of eight random bytes and their proof."""
    return _bind(_random(plain, key, 8), lambda r: _bind(F.concat(r, _proof(r, plain, key, 8)), token))


def _proven(plain: Column, iv: Column, key: bytes) -> Column:
    """The decrypted value if the IV belongs to it, else NULL."""
    return _bind(plain, lambda p: F.when(_proof(F.substring(iv, 1, 8), p, key, 8) == F.substring(iv, 9, 8), p))


def _two_parts(token: Column, open_value) -> Column:
    """``open_value(ciphertext, iv)`` of a token hb(ciphertext) | hb(iv) in its only spelling."""

    def opened(p: Column) -> Column:
        ct, iv = _unhb(F.get(p, F.lit(0))), _unhb(F.get(p, F.lit(1)))
        ok = (F.size(p) == 2) & (F.length(iv) == 16) & (F.length(ct) > 0) & (F.concat_ws("|", _hb(ct), _hb(iv)) == token)
        return F.when(ok, open_value(ct, iv))

    return _bind(_parts(token), opened)


def _parts(token: Column) -> Column:
    return F.split(token, r"\|")


# GCM ----------------------------------------------------------------------


def gcm_encrypt(plain: Column, key: bytes) -> Column:
    def token(out: Column) -> Column:
        n = F.length(out)
        return F.concat_ws(
            "|",
            _hex(F.substring(out, 13, n - 28)),
            _hex(F.substring(out, 1, 12)),
            _hex(F.substring(out, n - 15, 16)),
        )

    return _bind(F.aes_encrypt(plain, _key(key), F.lit("GCM")), token)


def gcm_decrypt(token: Column, key: bytes) -> Column:
    p = _parts(token)
    ct, iv, tag = F.unhex(F.element_at(p, 1)), F.unhex(F.element_at(p, 2)), F.unhex(F.element_at(p, 3))
    ok = (F.size(p) == 3) & (F.length(iv) == 12) & (F.length(tag) == 16)
    return F.when(ok, F.try_aes_decrypt(F.concat(iv, ct, tag), _key(key), F.lit("GCM")))


# CBC ----------------------------------------------------------------------


def cbc_encrypt(plain: Column, key: bytes) -> Column:
    def token(iv: Column) -> Column:
        out = F.aes_encrypt(plain, _key(key), F.lit("CBC"), F.lit("PKCS"), iv)
        return F.concat_ws("|", _hb(F.substring(out, 17, 1 << 30)), _hb(iv))

    return _with_proven_iv(plain, key, token)


def cbc_decrypt(token: Column, key: bytes) -> Column:
    def value(ct: Column, iv: Column) -> Column:
        return _proven(F.try_aes_decrypt(F.concat(iv, ct), _key(key), F.lit("CBC")), iv, key)

    return _two_parts(token, value)


# OFB ----------------------------------------------------------------------


def ofb_keystream(iv: Column, n_bytes: Column, key: bytes) -> Column:
    """OFB keystream: CBC encryption of zero blocks under ``iv`` (IV dropped)."""
    n = _blocks(n_bytes) * 16
    return F.substring(F.aes_encrypt(_zeros(n), _key(key), F.lit("CBC"), F.lit("PKCS"), iv), 17, n)


def ofb_encrypt(plain: Column, key: bytes) -> Column:
    def token(iv: Column) -> Column:
        return F.concat_ws("|", _hb(_xor(plain, ofb_keystream(iv, F.length(plain), key))), _hb(iv))

    return _with_proven_iv(plain, key, token)


def ofb_decrypt(token: Column, key: bytes) -> Column:
    return _two_parts(token, lambda ct, iv: _proven(_xor(ct, ofb_keystream(iv, F.length(ct), key)), iv, key))


# CFB with 8-bit segments ---------------------------------------------------


def cfb8_encrypt(plain: Column, iv: Column, key: bytes) -> Column:
    """CFB-8 encryption under an explicit IV."""
    data = F.transform(F.regexp_extract_all(F.hex(plain), F.lit(".."), 0), lambda x: F.conv(x, 16, 10).cast("int"))

    def step(done: Column, x: Column) -> Column:
        register = F.substring(done, -16, 16)
        return F.concat(done, _byte(x.bitwiseXOR(_first_byte(F.aes_encrypt(register, _key(key), F.lit("ECB"), F.lit("PKCS"))))))

    return F.substring(F.aggregate(data, iv, step), 17, 1 << 30)


def cfb8_decrypt(ciphertext: Column, iv: Column, key: bytes) -> Column:
    """CFB-8 decryption under an explicit IV: byte i was encrypted under the 16 bytes before it."""
    line, places = F.hex(F.concat(iv, ciphertext)), F.sequence(F.lit(0), F.length(ciphertext) - 1)
    registers = F.unhex(F.array_join(F.transform(places, lambda i: F.substring(line, i * 2 + 1, F.lit(32))), ""))
    blocks = F.hex(F.aes_encrypt(registers, _key(key), F.lit("ECB"), F.lit("PKCS")))
    stream = _bind(blocks, lambda b: F.array_join(F.transform(places, lambda i: F.substring(b, i * 32 + 1, F.lit(2))), ""))
    return _xor(ciphertext, F.unhex(stream))


def cfb_encrypt(plain: Column, key: bytes) -> Column:
    return _with_proven_iv(plain, key, lambda iv: F.concat_ws("|", _hb(cfb8_encrypt(plain, iv, key)), _hb(iv)))


def cfb_decrypt(token: Column, key: bytes) -> Column:
    return _two_parts(token, lambda ct, iv: _proven(cfb8_decrypt(ct, iv, key), iv, key))


# CTR ----------------------------------------------------------------------


def ctr_keystream(nonce: Column, counter: Column, n_bytes: Column, key: bytes) -> Column:
    """ECB encryption of blocks nonce(8 bytes) + big-endian counter(8 bytes)."""
    n = _blocks(n_bytes)
    blocks = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.concat(F.hex(nonce), F.lpad(F.hex(counter.cast("long") + i), 16, "0")),
    )
    return F.substring(F.aes_encrypt(F.unhex(F.array_join(blocks, "")), _key(key), F.lit("ECB"), F.lit("PKCS")), 1, n * 16)


def ctr_encrypt(plain: Column, key: bytes) -> Column:
    """The nonce's first half and the start counter are random, its second half proves both and the value."""

    def token(r: Column) -> Column:
        counter = _first_byte(F.substring(r, 5, 1))
        nonce = F.concat(F.substring(r, 1, 4), _proof(r, plain, key, 4))
        stream = _bind(nonce, lambda n: F.struct(n.alias("n"), _xor(plain, ctr_keystream(n, counter, F.length(plain), key)).alias("ct")))
        return _bind(stream, lambda t: F.concat_ws("|", _hb(t["ct"]), counter.cast("string"), _hb(t["n"])))

    return _bind(_random(plain, key, 5), token)


def ctr_decrypt(token: Column, key: bytes) -> Column:
    def opened(p: Column) -> Column:
        ct, nonce = _unhb(F.get(p, F.lit(0))), _unhb(F.get(p, F.lit(2)))
        counter = F.get(p, F.lit(1)).try_cast("int")
        spelled = F.concat_ws("|", _hb(ct), counter.cast("string"), _hb(nonce)) == token
        ok = (F.size(p) == 3) & (F.length(nonce) == 8) & (F.length(ct) > 0) & counter.between(0, 255) & spelled
        random = F.concat(F.substring(nonce, 1, 4), _byte(counter))
        plain = _xor(ct, ctr_keystream(nonce, counter, F.length(ct), key))
        return F.when(ok, _bind(plain, lambda v: F.when(_proof(random, v, key, 4) == F.substring(nonce, 5, 4), v)))

    return _bind(_parts(token), opened)


# Deterministic --------------------------------------------------------------


def _iv_key(key: bytes) -> bytes:
    return hashlib.sha256(key + b"|synthetic-iv").digest()


def _synthetic_iv(plain: Column, key: bytes) -> Column:
    """A keyed function of the value: AES under a sub-key of SHA-256(value)."""
    digest = F.substring(F.unhex(F.sha2(plain, 256)), 1, 16)
    return F.substring(F.aes_encrypt(digest, _key(_iv_key(key)), F.lit("ECB"), F.lit("PKCS")), 1, 16)


def det_encrypt(plain: Column, key: bytes) -> Column:
    """Equal values give equal tokens; the IV depends on key and value only."""
    return _hex(F.aes_encrypt(plain, _key(key), F.lit("CBC"), F.lit("PKCS"), _synthetic_iv(plain, key)))


def det_decrypt(token: Column, key: bytes) -> Column:
    b = F.unhex(token)
    ok = (F.length(b) >= 32) & (F.length(b) % 16 == 0)
    plain = F.try_aes_decrypt(b, _key(key), F.lit("CBC"))
    # A token whose IV is not the one the value implies was altered.
    return F.when(ok & (_synthetic_iv(plain, key) == F.substring(b, 1, 16)), plain)


_ENCRYPT = {
    "aes_gcm": gcm_encrypt,
    "aes_cbc": cbc_encrypt,
    "aes_ofb": ofb_encrypt,
    "aes_cfb": cfb_encrypt,
    "aes_ctr": ctr_encrypt,
    "aes_det": det_encrypt,
}
_DECRYPT = {
    "aes_gcm": gcm_decrypt,
    "aes_cbc": cbc_decrypt,
    "aes_ofb": ofb_decrypt,
    "aes_cfb": cfb_decrypt,
    "aes_ctr": ctr_decrypt,
    "aes_det": det_decrypt,
}


def encrypt(value: Column, mode: str, key: bytes) -> Column:
    """Token of ``value`` in ``mode``; pass-through values and NULL unchanged."""
    text = value.cast("string")
    return with_pass_through(text, _ENCRYPT[mode](_plain(text), key))


def decrypt(token: Column, mode: str, key: bytes) -> Column:
    """Clear value of a token; NULL for a malformed token."""
    text = token.cast("string")
    return with_pass_through(text, _text(_DECRYPT[mode](text, key)))
