"""AES modes against the published example vectors (NIST SP 800-38A), and altered tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions import ciphers, fpe

KEY = bytes.fromhex("603deb1015ca71be2b73aef0857d77811f352c073b6108d72d9810a30914dff4")
IV = "000102030405060708090a0b0c0d0e0f"
BLOCKS = "6bc1bee22e409f96e93d7e117393172aae2d8a571e03ac9c9eb76fac45af8e51"
OFB = "dc7e84bfda79164b7ecd8486985d38604febdc6740d20b3ac88f6ad82a4fb08d"
CTR = "601ec313775789a5b7a7f504bbf3d228f443e3ca4d62b59aca84e990cacaf5c5"
CFB8 = "dc1f1a8520a64db55fcc8ac554844e889700"


def computed(spark, column):
    return spark.range(1).select(F.lower(F.hex(column))).first()[0]


def given(text):
    return F.unhex(F.lit(text))


def test_published_vectors(spark):
    stream = ciphers.ofb_keystream(given(IV), F.lit(32), KEY)
    assert computed(spark, ciphers._xor(given(BLOCKS), stream)) == OFB
    # The example's counter block f0f1...ff as a nonce and a counter of eight bytes each.
    counter = int.from_bytes(bytes.fromhex("f8f9fafbfcfdfeff"), "big", signed=True)
    stream = ciphers.ctr_keystream(given("f0f1f2f3f4f5f6f7"), F.lit(counter), F.lit(32), KEY)
    assert computed(spark, ciphers._xor(given(BLOCKS), stream)) == CTR
    assert computed(spark, ciphers.cfb8_encrypt(given(BLOCKS[:36]), given(IV), KEY)) == CFB8
    assert computed(spark, ciphers.cfb8_decrypt(given(CFB8), given(IV), KEY)) == BLOCKS[:36]


VALUES = ["70000000037", "x", "José 漢字", "a longer value of more than thirty-two bytes", "70000000037", "NI", "", None]


@pytest.mark.parametrize("mode", ciphers.MODES)
def test_altered_tokens_give_null(spark, scratch_dir, mode):
    rows = spark.createDataFrame(list(enumerate(VALUES)), "id int, v string").select("id", "v", ciphers.encrypt(F.col("v"), mode, KEY).alias("t"))
    rows.write.parquet(f"{scratch_dir}/{mode}")
    tokens = {r.id: (r.v, r.t) for r in spark.read.parquet(f"{scratch_dir}/{mode}").collect()}
    assert (tokens[0][1] == tokens[4][1]) == (mode == "aes_det")
    changed = [(i, None, t, v) for i, (v, t) in tokens.items()]
    for i in range(4):
        token = tokens[i][1]
        for place, letter in enumerate(token):
            other = "|" if letter == "|" else format(int(letter, 16) ^ 1, "x")
            changed.append((i, place, token[:place] + (other if letter != "|" else "0") + token[place + 1 :], None))
        changed += [(i, -1, token + "0", None), (i, -2, token[:-2], None), (i, -3, "|" + token, None), (i, -4, token.upper(), None if token.upper() != token else tokens[i][0])]
    frame = spark.createDataFrame(changed, "id int, place int, t string, expected string")
    if mode in ("aes_gcm", "aes_det"):  # plain hexadecimal text, where capitals mean the same
        frame = frame.where("place is null or place <> -4")
    wrong = frame.withColumn("clear", ciphers.decrypt(F.col("t"), mode, KEY)).where("not (clear <=> expected)").collect()
    assert not wrong, wrong[:3]


def test_format_preserving_tokens_of_earlier_versions_can_be_reversed():
    # Tokens made by an earlier version of the library, of invented values.
    known = {"70000000037": "76005996076", "ana.souza@example.com": ">FK~{)0ubv+/{b\\Z^$] q", "7": "6", "~": ":", "NI": "NI", "é": None}
    cipher = fpe.FormatPreservingCipher("Fv2!cN8@tR5#mX1$")
    assert cipher.apply(known) == known
    assert cipher.apply([t for t in known.values() if t], inverse=True) == {t: v for v, t in known.items() if t}
