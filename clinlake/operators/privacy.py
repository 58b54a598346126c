"""Privacy: reversible encryption of direct identifiers, and restricted views.

Encryption uses Spark's built-in ``aes_encrypt`` in GCM mode, which draws a
fresh random IV per value, so equal inputs give different ciphertexts.  The
key is an expression literal: it appears in query plans and event logs, so
pass it from a secret store at run time and keep plan logging away from
untrusted readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Direct identifiers of the Silver patient table.
DIRECT_IDENTIFIERS = ("display_name_fallback", "first_name", "last_name", "mrn", "birth_date")
# Columns hidden from consumers without identity rights.
RESTRICTED_COLUMNS = ("display_name_fallback", "first_name", "last_name", "mrn", "birth_date", "postal_code")


def _as_text(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def encrypt_columns(df: DataFrame, key: bytes, columns: Sequence[str] = DIRECT_IDENTIFIERS) -> DataFrame:
    """Replace ``columns`` by AES-GCM ciphertext of their UTF-8 text; NULL stays NULL."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    k = F.lit(bytearray(key))
    return df.select(
        *[
            F.aes_encrypt(F.encode(_as_text(df, c), "UTF-8"), k, F.lit("GCM")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def decrypt_columns(df: DataFrame, key: bytes, columns: Sequence[str] = DIRECT_IDENTIFIERS) -> DataFrame:
    """Inverse of ``encrypt_columns``: the original text of each value (a wrong key fails)."""
    k = F.lit(bytearray(key))
    return df.select(
        *[
            F.decode(F.aes_decrypt(F.col(c), k, F.lit("GCM")), "UTF-8").alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def restrict(df: DataFrame, hide: Sequence[str], allowed_states: Sequence[str] | None) -> DataFrame:
    """Hide ``hide`` columns (typed NULLs) and keep rows whose state is allowed."""
    rows = df.filter(F.col("state").isin(*allowed_states)) if allowed_states is not None else df
    types = {f.name: f.dataType for f in df.schema.fields}
    return rows.select(*[F.lit(None).cast(types[c]).alias(c) if c in hide else F.col(c) for c in df.columns])
