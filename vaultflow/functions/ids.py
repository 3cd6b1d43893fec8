"""Deterministic UUIDv5 identifiers as Spark column expressions.

Ids are derived from natural keys, so reruns, input order and repeated rows
never change them. The computation follows RFC 4122 section 4.3: SHA-1 of
namespace bytes followed by the UTF-8 name, truncated to 16 bytes, with the
version nibble set to 5 and the variant bits to 10.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of every id the package issues.
ID_NAMESPACE = "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee"


def uuid5_col(name: Column, namespace: str = ID_NAMESPACE) -> Column:
    """UUIDv5 of the UTF-8 text ``name`` in ``namespace``, canonical form."""
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
         .bitwiseAND(F.lit(3)).bitwiseOR(F.lit(8))).cast("string"), 10, 16))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-5"),
        F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12))


def vault_id_col(chain_id: Column, address: Column) -> Column:
    """Vault, token and user ids: UUIDv5 of ``'{chain_id}:{address}'``."""
    return uuid5_col(F.concat_ws(":", chain_id.cast("string"), F.lower(address)))


def event_id_col(vault_id: Column, block_number: Column, log_index: Column) -> Column:
    """Event id: UUIDv5 of ``'{vault_id}:{block_number}:{log_index}'``."""
    return uuid5_col(F.concat_ws(":", vault_id, block_number.cast("string"),
                                 log_index.cast("string")))
