"""Masking, encryption and format-preserving tokens."""

import hashlib
import os

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from strata.functions import ciphers, fpe
from strata.functions.masking import Domain, MaskField, hash_mask, mask_column, mask_table
from strata.operators.vault import reidentify, rotate_salt, vault_pairs
from strata.plans import privacy
from strata.session import hidden_text
from strata.sqlfiles import sql_text

PASS = ("", "NI", "null")


def _sha(kind, text):
    if kind == "sha256":
        return hashlib.sha256(text.encode()).hexdigest()
    if kind == "sha512":
        return hashlib.sha512(text.encode()).hexdigest()
    return hashlib.sha256(hashlib.sha512(text.encode()).hexdigest().encode()).hexdigest()


def _expected(kind, value, salt, layout="$SALT$VALUE"):
    if value is None or value in PASS:
        return value
    return _sha(kind, layout.replace("$SALT", salt).replace("$VALUE", value))


def test_document_sha256_matches_sql(spark, sf_dir, duck):
    assert_same_rows(privacy.mask_document_sha256_job(spark, sf_dir), duck, sql_text(privacy.__file__, "document_sha256"))


def test_email_user_matches_sql(spark, sf_dir, duck):
    assert_same_rows(privacy.mask_email_user_job(spark, sf_dir), duck, sql_text(privacy.__file__, "email_user_sha256"))


@pytest.mark.parametrize("job,column,kind", [
    (privacy.mask_name_sha512_job, "NOM_ALUNO", "sha512"),
    (privacy.mask_email_sha512_256_job, "DSC_EMAIL", "sha512_256"),
])
def test_sha512_masks_match_hashlib(spark, sf_dir, job, column, kind):
    raw = spark.read.parquet(f"{sf_dir}/student_contracts.parquet").select(column).collect()
    got = job(spark, sf_dir).select(column).collect()
    assert [r[0] for r in got] == [_expected(kind, r[0], privacy.DOCUMENT_SALT) for r in raw]


def test_hash_edge_values(spark):
    # Made-up values, including a decomposed accent and the pass-through words.
    rows = [("José",), ("José",), ("",), ("NI",), ("null",), (None,), ("a$VALUEb",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(hash_mask(F.col("v"), "sha256", "s$VALUE", "$SALT|$VALUE").alias("t")).collect()
    # The salt is placed first, then every $VALUE (also one inside the salt) takes the value.
    for (v,), r in zip(rows, got):
        if v is None or v in PASS:
            assert r.t == v
        else:
            text = "s$VALUE|$VALUE".replace("$VALUE", v)
            assert r.t == hashlib.sha256(text.encode()).hexdigest()
    assert got[0].t != got[1].t


def test_mask_policy_table(spark, sf_dir):
    out = privacy.mask_policy_job(spark, sf_dir)
    assert out.columns[-2:] == ["COD_CPFCGC_PES", "DSC_EMAIL_MASK"]
    assert "DSC_EMAIL" not in out.columns and "NUM_TELEFONE" in out.columns
    raw = spark.read.parquet(f"{sf_dir}/student_contracts.parquet").select("COD_CPFCGC_PES", "DSC_EMAIL").collect()
    got = out.select("COD_CPFCGC_PES", "DSC_EMAIL_MASK").collect()
    for (doc, mail), (tdoc, tmail) in zip(raw, got):
        assert tdoc == _expected("sha256", doc, "k3Rv-sal-0425")
        assert tmail == _expected("sha512", mail, "p8Lw-sal-1107", "$VALUE#$SALT")


def test_mask_policy_rejects_unknown_names(spark):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        mask_table(df, [MaskField("x", "nope")], {}, {})
    with pytest.raises(ValueError):
        mask_table(df, [MaskField("x", "d")], {"d": Domain("d", "sha256", salt_name="missing")}, {})
    with pytest.raises(ValueError):
        mask_table(df, [MaskField("x", "d")], {"d": Domain("d", "md5", salt_name="s")}, {"s": "x"})


def _sorted(values):
    return sorted(values, key=repr)


@pytest.mark.parametrize("mode", ciphers.MODES)
def test_encryption_round_trip(spark, sf_dir, mode):
    job = privacy.encryption_job(spark, sf_dir, mode)
    raw = spark.read.parquet(f"{sf_dir}/student_contracts.parquet").select("COD_CONTRATO", "COD_CPFCGC_PES").collect()
    got = job.collect()
    assert _sorted((r.COD_CONTRATO, r.restored) for r in got) == _sorted(tuple(r) for r in raw)
    for row in got:
        if row.restored is None or row.restored in PASS:
            assert row.token == row.restored
        else:
            assert row.token != row.restored
    parts = {"aes_gcm": 3, "aes_ctr": 3, "aes_det": 1}.get(mode, 2)
    assert all(len(r.token.split("|")) == parts for r in got if r.token not in (None, *PASS))


def test_deterministic_tokens_join(spark, sf_dir):
    df = privacy.encryption_job(spark, sf_dir, "aes_det").where(F.col("token").isNotNull())
    pairs = df.select("token", "restored").distinct()
    assert pairs.select("token").distinct().count() == pairs.select("restored").distinct().count() == pairs.count()


def test_altered_tokens_give_null(spark):
    # Made-up passphrase, salt and document number.
    key = ciphers.derive_key("0123456789abcdef", "made-up-salt")
    df = spark.createDataFrame([("12345678901",)], "v string")
    for mode in ("aes_gcm", "aes_cbc", "aes_det"):
        t = df.select(ciphers.encrypt(F.col("v"), mode, key).alias("t")).first().t
        bad = "0" + t[1:] if t[0] != "0" else "1" + t[1:]
        out = spark.createDataFrame([(bad,), ("zz|zz",), ("x",)], "t string").select(
            ciphers.decrypt(F.col("t"), mode, key).alias("r")
        )
        assert [r.r for r in out.collect()] == [None, None, None], mode


def test_passphrase_length_is_checked():
    with pytest.raises(ValueError):
        ciphers.derive_key("short", "salt")


def test_format_tokens_properties():
    # Made-up key and values.
    c = fpe.FormatPreservingCipher("made-up key 123")
    samples = ["000123", "12345678901", "ab-12", "x", "9", "joao@EXAMPLE.com", " lead space", "NI", "null", ""]
    for v in samples:
        t = c.encrypt(v)
        if v in PASS:
            assert t == v
            continue
        assert len(t) == len(v) and c.decrypt(t) == v and c.encrypt(v) == t
        if v.isdigit():
            assert t.isdigit()
        else:
            assert not t.isdigit() and t not in PASS and all(32 <= ord(ch) < 127 for ch in t)
    assert c.encrypt("é") is None and c.encrypt("a\tb") is None
    digits = {c.encrypt(f"{i:03d}") for i in range(1000)}
    assert len(digits) == 1000


def test_tokenize_format_job(spark, sf_dir):
    got = privacy.tokenize_format_job(spark, sf_dir).collect()
    raw = spark.read.parquet(f"{sf_dir}/student_contracts.parquet").select("COD_CPFCGC_PES", "DSC_EMAIL").collect()
    for r in got:
        for tok, back in ((r.doc_token, r.doc_restored), (r.mail_token, r.mail_restored)):
            if tok is None:
                assert back is None
                continue
            assert back is not None and len(tok) == len(back)
            if back.isdigit():
                assert tok.isdigit()
    cipher = fpe.FormatPreservingCipher(privacy.SAMPLE_TOKEN_KEY)
    expected = _sorted(cipher.encrypt(r.COD_CPFCGC_PES) for r in raw)
    assert _sorted(r.doc_token for r in got) == expected
    assert _sorted(r.doc_restored for r in got) == _sorted(r.COD_CPFCGC_PES if cipher.encrypt(r.COD_CPFCGC_PES) is not None else None for r in raw)


def test_tokenize_prefix_job(spark, sf_dir):
    got = privacy.tokenize_prefix_job(spark, sf_dir).collect()
    raw = spark.read.parquet(f"{sf_dir}/student_contracts.parquet").select("COD_CPFCGC_PES").collect()
    assert _sorted(r.restored for r in got) == _sorted(r.COD_CPFCGC_PES for r in raw)
    for r in got:
        doc = r.restored
        if doc is None or doc in PASS:
            assert r.token == doc
            continue
        assert len(r.token) == len(doc) and r.token[6:] == doc[6:]
        if doc[:6].isdigit():
            assert r.token[:6].isdigit()


def test_non_text_values_hash_their_spark_text(spark):
    # Made-up salt "s".
    df = spark.createDataFrame([(True, 12, 1.5)], "b boolean, n int, d double")
    row = df.select(*[hash_mask(F.col(c), "sha256", "s").alias(c) for c in df.columns]).first()
    assert row.b == hashlib.sha256(b"strue").hexdigest()
    assert row.n == hashlib.sha256(b"s12").hexdigest()
    assert row.d == hashlib.sha256(b"s1.5").hexdigest()


def test_mask_name_equal_to_field_masks_in_place(spark):
    # Made-up salt.
    df = spark.createDataFrame([("a", "x")], "k string, v string")
    out = mask_table(df, [MaskField("v", "d", mask_name="v", keep_mask_name=True)], {"d": Domain("d", "sha256", salt_name="s")}, {"s": "salt"})
    assert out.columns == ["k", "v"] and out.first().v == hashlib.sha256(b"saltx").hexdigest()


def test_log_only_masking_skips_the_vault(spark, scratch_dir):
    import os

    from strata.operators.vault import mask_and_record

    # Made-up documents.
    df = spark.createDataFrame([("111", "a"), ("222", "b")], "doc string, other string")
    domains = {"dom": Domain("dom", "sha256", salt_name="s")}
    fields = [MaskField("doc", "dom")]
    out = mask_and_record(df, fields, domains, {"s": "made-up"}, f"{scratch_dir}/vault", f"{scratch_dir}/log", "job", "r1", ["doc"], keep_only_log=True)
    assert out.count() == 2 and out.columns == ["other", "doc"]
    assert os.path.isdir(f"{scratch_dir}/log/dom") and not os.path.exists(f"{scratch_dir}/vault/dom")
    mask_and_record(df, fields, domains, {"s": "made-up"}, f"{scratch_dir}/vault", f"{scratch_dir}/log", "job", "r1", ["doc"])
    assert spark.read.parquet(f"{scratch_dir}/vault/dom").count() == 2


def test_random_tokens_agree_between_vault_and_output(spark, scratch_dir):
    from strata.operators.vault import mask_and_record

    # Made-up documents and passphrase.
    df = spark.createDataFrame([("111",), ("222",), ("111",)], "doc string")
    domains = {"dom": Domain("dom", "aes_gcm", salt_name="s", secret="0123456789abcdef")}
    out = mask_and_record(df, [MaskField("doc", "dom")], domains, {"s": "made-up"}, f"{scratch_dir}/vault", f"{scratch_dir}/log", "job", "r1", ["doc"])
    vault = spark.read.parquet(f"{scratch_dir}/vault/dom")
    assert {r.doc for r in out.collect()} <= {r.TOKEN for r in vault.collect()}


def test_mask_and_record_into_a_bucketed_vault(spark, scratch_dir):
    from strata.operators.vault import mask_and_record

    # Made-up documents and salt.
    df = spark.createDataFrame([("111",), ("222",), ("111",)], "doc string")
    domains = {"dom": Domain("dom", "sha256", salt_name="s")}
    spark.sql("DROP TABLE IF EXISTS mask_integration.dom_vault")
    for _ in range(2):
        mask_and_record(df, [MaskField("doc", "dom")], domains, {"s": "made-up"}, f"{scratch_dir}/vault", None, "job", "r1", ["doc"],
                        vault_tables={"dom": "mask_integration.dom_vault"})
    assert spark.table("mask_integration.dom_vault").count() == 2


def test_new_salt_keeps_tokens_joinable_and_stays_out_of_plans(spark, scratch_dir):
    # Values and salts are made up for this test.
    domain, old, new = Domain("d", "sha256"), "old-salt", "new-salt"
    clear = spark.createDataFrame([("Ana", 1), ("Ana", 2), ("Rui", 3), ("NI", 4), ("", 5), (None, 6)], "name string, id int")
    masked, vault = mask_column(clear, "name", "sha256", old), vault_pairs(clear, "name", hash_mask(F.col("name"), "sha256", old))
    out = rotate_salt(masked, vault, ["name"], domain, new, f"{scratch_dir}/masked", f"{scratch_dir}/vault")
    expected = mask_column(clear, "name", "sha256", new)
    assert sorted(out.collect(), key=lambda r: r.id) == sorted(expected.collect(), key=lambda r: r.id)
    renewed = spark.read.parquet(f"{scratch_dir}/vault")
    assert reidentify(out, [("name", renewed, "CLEAR_VALUE", "TOKEN")]).count() == 5
    with pytest.raises(Exception, match="no pair in the vault"):
        rotate_salt(masked, vault.where("CLEAR_VALUE <> 'Rui'"), ["name"], domain, new, f"{scratch_dir}/m2", f"{scratch_dir}/v2")
    assert not os.path.exists(f"{scratch_dir}/v2")
    hidden = clear.select(hash_mask(F.col("name"), "sha256", hidden_text(spark, new)))
    hidden.collect()
    assert new not in hidden._jdf.queryExecution().toString()
