"""Masking jobs over the contract extract: hashes, ciphers and format-preserving tokens.

Each job reads the extract, masks one or more personal columns and returns the
contract key and batch next to the tokens. The salts, passphrases and token
keys below are made-up sample values for these jobs, not secrets of any system;
production jobs pass their own through the ``Domain`` policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import ciphers, fpe
from strata.functions.masking import Domain, MaskField, hash_mask, mask_table
from strata.sources.files import read_table

TABLE = "student_contracts"

# Sample secrets, invented for the sample jobs.
SAMPLE_SALTS = {"salt_doc": "k3Rv-sal-0425", "salt_mail": "p8Lw-sal-1107"}
SAMPLE_PASSPHRASE = "Qm7#vT2p!Lx9$Rb4@Nz6&Wc8^Hy3*Ke5"
SAMPLE_TOKEN_KEY = "Fv2!cN8@tR5#mX1$"

DOCUMENT_SALT = SAMPLE_SALTS["salt_doc"]

# Sample masking policy of the contract extract.
SAMPLE_DOMAINS = {
    "dom_doc": Domain("dom_doc", "sha256", salt_name="salt_doc", layout="$SALT$VALUE"),
    "dom_mail": Domain("dom_mail", "sha512", salt_name="salt_mail", layout="$VALUE#$SALT"),
}
SAMPLE_FIELDS = [
    MaskField("COD_CPFCGC_PES", "dom_doc"),
    MaskField("DSC_EMAIL", "dom_mail", mask_name="DSC_EMAIL_MASK", keep_mask_name=True),
    MaskField("NUM_TELEFONE", "dom_doc", active=False),
]


def _contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _hash_job(spark: SparkSession, tables_dir: str, column: str, mask_type: str, pattern: str | None = None) -> DataFrame:
    df = _contracts(spark, tables_dir)
    return df.select(
        "COD_CONTRATO",
        "execution_ts",
        hash_mask(F.col(column), mask_type, DOCUMENT_SALT, "$SALT$VALUE", pattern).alias(column),
    )


def mask_document_sha256_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person document replaced by its salted SHA-256 token."""
    return _hash_job(spark, tables_dir, "COD_CPFCGC_PES", "sha256")


def mask_name_sha512_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student name replaced by its salted SHA-512 token."""
    return _hash_job(spark, tables_dir, "NOM_ALUNO", "sha512")


def mask_email_sha512_256_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail replaced by SHA-256 of the hex of its salted SHA-512."""
    return _hash_job(spark, tables_dir, "DSC_EMAIL", "sha512_256")


def mask_email_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail replaced by the salted SHA-256 of its user part (before '@')."""
    return _hash_job(spark, tables_dir, "DSC_EMAIL", "sha256", pattern="[^@]+")


def mask_contracts(df: DataFrame) -> DataFrame:
    """The extract masked by the sample policy."""
    return mask_table(df, SAMPLE_FIELDS, SAMPLE_DOMAINS, SAMPLE_SALTS)


def mask_policy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_contracts(_contracts(spark, tables_dir))


def sample_cipher_key() -> bytes:
    """Derived once per job from the sample passphrase and document salt."""
    return ciphers.derive_key(SAMPLE_PASSPHRASE, DOCUMENT_SALT)


def encryption_job(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Person document encrypted in ``mode`` and restored by the inverse."""
    key = sample_cipher_key()
    df = _contracts(spark, tables_dir).select(
        "COD_CONTRATO", "execution_ts", ciphers.encrypt(F.col("COD_CPFCGC_PES"), mode, key).alias("token")
    )
    return df.select("*", ciphers.decrypt(F.col("token"), mode, key).alias("restored"))


def encrypt_gcm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_gcm")


def encrypt_cbc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_cbc")


def encrypt_ofb_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_ofb")


def encrypt_cfb_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_cfb")


def encrypt_ctr_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_ctr")


def encrypt_deterministic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_job(spark, tables_dir, "aes_det")


def tokenize_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format-preserving tokens of the person document and e-mail, with inverses."""
    key = SAMPLE_TOKEN_KEY
    df = _contracts(spark, tables_dir).select(
        "COD_CONTRATO",
        "execution_ts",
        fpe.tokenize(F.col("COD_CPFCGC_PES"), key).alias("doc_token"),
        fpe.tokenize(F.col("DSC_EMAIL"), key).alias("mail_token"),
    )
    return df.select(
        "COD_CONTRATO",
        "execution_ts",
        "doc_token",
        fpe.detokenize(F.col("doc_token"), key).alias("doc_restored"),
        "mail_token",
        fpe.detokenize(F.col("mail_token"), key).alias("mail_restored"),
    )


# Characters of the person document tokenised by the prefix job.
PREFIX_LENGTH = 6


def tokenize_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the first six characters of the person document, tail kept clear."""
    key = SAMPLE_TOKEN_KEY
    df = _contracts(spark, tables_dir).select(
        "COD_CONTRATO",
        "execution_ts",
        fpe.tokenize_prefix(F.col("COD_CPFCGC_PES"), key, PREFIX_LENGTH).alias("token"),
    )
    return df.select("*", fpe.detokenize_prefix(F.col("token"), key, PREFIX_LENGTH).alias("restored"))
