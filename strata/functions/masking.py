"""Column masking by domain policy.

A domain names a mask type and its secrets (salt, layout, passphrase or key).
Columns masked in one domain get equal tokens for equal values, so they stay
joinable. Hash masks are built-in ``sha2`` expressions that run inside
whole-stage codegen; ciphers are in ``ciphers``; format-preserving tokens in
``fpe``. Rules shared by every mask:

* the value is read as text (Spark's cast) and the token is text;
* ``''``, ``'NI'`` and ``'null'`` pass through unchanged and NULL stays NULL;
* hashes use the layout and an optional pattern; ciphers take the whole value.

Secrets never appear in column names: every token column is aliased.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that every mask and unmask returns unchanged.
PASS_THROUGH = ("", "NI", "null")

HASH_TYPES = ("sha256", "sha512", "sha512_256")
CIPHER_TYPES = ("aes_gcm", "aes_cbc", "aes_ofb", "aes_cfb", "aes_ctr", "aes_det")


@dataclass(frozen=True)
class Domain:
    """A named masking policy.

    ``mask_type`` is one of ``HASH_TYPES``, ``CIPHER_TYPES``, ``fpe`` or
    ``fpe_<n>`` (format-preserving tokens on the first n characters).
    ``salt_name`` refers to a salt given separately; ``secret`` is the cipher
    passphrase or token key. The vault columns are named by the aliases.
    """

    name: str
    mask_type: str
    salt_name: str | None = None
    layout: str = "$SALT$VALUE"
    secret: str | None = field(default=None, repr=False)
    field_alias: str = "CLEAR_VALUE"
    mask_field_alias: str = "TOKEN"


@dataclass(frozen=True)
class MaskField:
    """A column to mask in a domain.

    The token column replaces the clear one at the end of the table, under the
    column's own name or, with ``keep_mask_name``, under ``mask_name``.
    ``pattern`` hashes only its first match in the value.
    """

    name: str
    domain: str
    mask_name: str | None = None
    active: bool = True
    pattern: str | None = None
    keep_mask_name: bool = False

    @property
    def output_name(self) -> str:
        return self.mask_name if self.keep_mask_name and self.mask_name else self.name


def with_pass_through(value: Column, token: Column) -> Column:
    """NULL stays NULL; '', 'NI' and 'null' are returned unchanged; else ``token``."""
    return F.when(value.isNull(), F.lit(None).cast("string")).when(value.isin(*PASS_THROUGH), value).otherwise(token)


def layout_text(value: Column, salt: str | Column, layout: str) -> Column:
    """The layout with ``$SALT`` replaced by the salt, then ``$VALUE`` by the value."""
    if isinstance(salt, Column):
        named = {"$SALT": salt, "$VALUE": value}
        return F.concat(*[named.get(part, F.lit(part)) for part in re.split(r"(\$SALT|\$VALUE)", layout) if part])
    parts = layout.replace("$SALT", salt).split("$VALUE")
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(value)
        if part:
            pieces.append(F.lit(part))
    return F.concat(*pieces) if pieces else F.lit("")


def hash_token(text: Column, mask_type: str) -> Column:
    if mask_type == "sha256":
        return F.sha2(text, 256)
    if mask_type == "sha512":
        return F.sha2(text, 512)
    if mask_type == "sha512_256":
        # SHA-256 of the hex text of SHA-512; not the truncated SHA-512/256 standard.
        return F.sha2(F.sha2(text, 512), 256)
    raise ValueError(f"unknown hash mask type {mask_type!r}")


def hash_mask(
    value: Column,
    mask_type: str,
    salt: str | Column,
    layout: str = "$SALT$VALUE",
    pattern: str | None = None,
) -> Column:
    """Salted hex digest of a value, or of the first match of ``pattern`` in it.

    A salt given as a column of ``strata.session.hidden_text`` stays out of plans and logs.

    A value with no match of ``pattern`` gives NULL.
    """
    text = value.cast("string")
    hashed = F.regexp_substr(text, F.lit(pattern)) if pattern else text
    return with_pass_through(text, hash_token(layout_text(hashed, salt, layout), mask_type))


def mask_column(df: DataFrame, column: str, mask_type: str, salt: str, layout: str = "$SALT$VALUE", pattern: str | None = None) -> DataFrame:
    """Replace ``column`` in place by its hash token."""
    token = hash_mask(F.col(column), mask_type, salt, layout, pattern)
    return df.withColumn(column, token)


def mask_expr(value: Column, domain: Domain, salts: Mapping[str, str], pattern: str | None) -> Column:
    from strata.functions import ciphers, fpe

    if domain.mask_type in HASH_TYPES:
        return hash_mask(value, domain.mask_type, salts[domain.salt_name], domain.layout, pattern)
    if domain.mask_type in CIPHER_TYPES:
        key = ciphers.derive_key(domain.secret, salts[domain.salt_name])
        return ciphers.encrypt(value, domain.mask_type, key)
    if domain.mask_type == "fpe":
        return fpe.tokenize(value, domain.secret)
    if domain.mask_type.startswith("fpe_"):
        return fpe.tokenize_prefix(value, domain.secret, int(domain.mask_type[4:]))
    raise ValueError(f"unknown mask type {domain.mask_type!r}")


def validate_policy(fields: Sequence[MaskField], domains: Mapping[str, Domain], salts: Mapping[str, str]) -> None:
    """Fail before running on an unknown domain, salt or mask type, or a bad key."""
    from strata.functions import ciphers

    for f in fields:
        if not f.active:
            continue
        if f.domain not in domains:
            raise ValueError(f"field {f.name!r}: unknown domain {f.domain!r}")
        d = domains[f.domain]
        known = d.mask_type in HASH_TYPES or d.mask_type in CIPHER_TYPES or d.mask_type == "fpe" or (
            d.mask_type.startswith("fpe_") and d.mask_type[4:].isdigit()
        )
        if not known:
            raise ValueError(f"domain {d.name!r}: unknown mask type {d.mask_type!r}")
        if d.mask_type in HASH_TYPES or d.mask_type in CIPHER_TYPES:
            if d.salt_name not in salts:
                raise ValueError(f"domain {d.name!r}: unknown salt {d.salt_name!r}")
        if d.mask_type in CIPHER_TYPES:
            ciphers.check_passphrase(d.secret)
        if d.mask_type.startswith("fpe") and not d.secret:
            raise ValueError(f"domain {d.name!r}: a token key is required")


def mask_table(
    df: DataFrame,
    fields: Sequence[MaskField],
    domains: Mapping[str, Domain],
    salts: Mapping[str, str],
) -> DataFrame:
    """Mask each active field by its domain, drop the clear columns, append tokens.

    Unmasked columns keep their order; token columns follow in field order.
    One projection: the whole table is masked in a single pass.
    """
    validate_policy(fields, domains, salts)
    active = [f for f in fields if f.active]
    for f in active:
        if f.name not in df.columns:
            raise ValueError(f"mask_table: no column {f.name!r}")
    masked = {f.name for f in active}
    kept = [F.col(c) for c in df.columns if c not in masked]
    tokens = [mask_expr(F.col(f.name), domains[f.domain], salts, f.pattern).alias(f.output_name) for f in active]
    return df.select(*kept, *tokens)
