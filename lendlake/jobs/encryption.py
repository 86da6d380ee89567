"""Encryption at rest for card numbers, using AES-256-GCM.

Each stored value consists of a random 12-byte nonce, the ciphertext and a 16-byte authentication tag, so identical
numbers encrypt differently and tampering is detected. Keys are passed as arguments and never stored. They do appear
in Spark's query plans, so protect the event logs and web UI as carefully as the keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.schemas import TRANSACTIONS_SCHEMA
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.warehouse import Warehouse

ENCRYPTED_TABLE = "encrypted_transactions"
_KEY_BYTES = 32


def encrypt_cards(warehouse: Warehouse, key: bytes) -> None:
    """Write ``card_transactions`` to ``encrypted_transactions``, replacing ``card_number`` with ``card_cipher``."""
    transactions_df = repartition_small_table(
        warehouse["card_transactions"].read(), enough_splits=2
    )
    ciphertext = F.aes_encrypt(F.col("card_number").cast("binary"), _validate_key(key))
    warehouse[ENCRYPTED_TABLE].replace(
        transactions_df.withColumn("card_cipher", ciphertext).drop("card_number")
    )


def rotate_key(warehouse: Warehouse, old_key: bytes, new_key: bytes) -> None:
    """Re-encrypt ``encrypted_transactions`` with a new key. Plaintext card numbers are never written or shuffled.

    Values encrypted with either key are accepted, so rotation is safe to rerun. If a value cannot be decrypted with
    either key, the job fails and the table is left unchanged.
    """
    table = warehouse[ENCRYPTED_TABLE]
    new_key_col = _validate_key(new_key)
    card_number = F.coalesce(
        F.try_aes_decrypt("card_cipher", _validate_key(old_key)),
        F.aes_decrypt("card_cipher", new_key_col),
    )
    table.replace(
        repartition_small_table(table.read(), enough_splits=2).withColumn(
            "card_cipher", F.aes_encrypt(card_number, new_key_col)
        )
    )
    table.purge()


def read_decrypted(warehouse: Warehouse, key: bytes) -> DataFrame:
    """Read ``encrypted_transactions`` with decrypted card numbers. A wrong key or tampered value fails the read."""
    card_number = F.aes_decrypt("card_cipher", _validate_key(key)).cast("string")
    decrypted_df = (
        warehouse[ENCRYPTED_TABLE].read().withColumn("card_number", card_number)
    )
    return decrypted_df.select(*TRANSACTIONS_SCHEMA.names, "card_cipher")


def _validate_key(key: bytes) -> Column:
    if len(key) != _KEY_BYTES:
        raise ValueError(f"a key must have {_KEY_BYTES} bytes")
    return F.lit(key)
