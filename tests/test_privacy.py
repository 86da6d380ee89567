"""Tests for masking, extracts and data subject requests. All card numbers and addresses are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import database, encryption, exports
from lendlake.jobs import privacy as jobs
from lendlake.operators import privacy
from lendlake.operators.credit.customers import with_customer
from lendlake.sources.dataset import TABLES
from lendlake.sources.warehouse import Warehouse
from tests.builders import (
    START,
    make_card_json,
    make_credit_json,
    credit_records,
    make_feed_df,
    make_df,
    make_staging_df,
    transactions,
)
from tests.support import (
    collect_sorted_rows,
    stopping_at,
    read_stored_values,
    collect_sorted_values,
)

CARD_NUMBERS = [None, "", "123", "4000001111110002"]
PARTLY_MASKED = [None, "******", "123******123", "400000******0002"]


@pytest.mark.parametrize(
    "role, expected",
    [
        ("ANALYST_ROLE", PARTLY_MASKED),
        ("DATA_ENG", PARTLY_MASKED),
        ("data_eng", ["****MASKED****"] * 4),
    ],
)
def test_masking_depends_on_role(spark, role, expected):
    view_df = privacy.build_analyst_view(
        transactions(spark, *[{"card_number": card} for card in CARD_NUMBERS]), role
    )
    assert collect_sorted_values(view_df, "card_number_masked") == expected


def test_bound_policy_persists_and_masks_before_filtering(spark, warehouse):
    warehouse["card_transactions"].append(
        transactions(spark, *[{"card_number": card} for card in CARD_NUMBERS])
    )
    jobs.bind_policy(warehouse, "card_transactions", "card_number", "card_number")
    warehouse["card_transactions"].replace(warehouse["card_transactions"].read())
    masked_df = jobs.read_as(
        Warehouse(spark, warehouse.root), "card_transactions", "DATA_ENG"
    )
    assert collect_sorted_values(masked_df, "card_number") == PARTLY_MASKED
    assert masked_df.filter(f"card_number = '{CARD_NUMBERS[-1]}'").isEmpty()
    assert (
        collect_sorted_values(warehouse["card_transactions"].read(), "card_number")
        == CARD_NUMBERS
    )


@pytest.mark.parametrize("role", ["AUDITOR_ROLE", None])
def test_all_access_paths_mask_card_numbers_for_auditors(
    spark, warehouse, tmp_path, role
):
    warehouse["card_transactions"].append(
        transactions(spark, {"card_number": CARD_NUMBERS[-1]})
    )
    jobs.bind_policy(warehouse, "card_transactions", "card_number", "card_number")
    database.create_tables(warehouse, str(tmp_path / "db"), "audited", role=role)
    exports.export_cards(warehouse, str(tmp_path / "files"), role=role)
    copy_df = jobs.copy_as(warehouse, "card_transactions", "copy", role)
    result_df = database.run_sql(
        warehouse, "SELECT * FROM card_transactions", role, into="result"
    )
    for output_df in (spark.table("audited.analytical"), copy_df, result_df):
        assert collect_sorted_values(output_df, "card_number") == ["****MASKED****"]
    exported_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "files").glob("*.gz")
    )
    assert (
        b"****MASKED****" in exported_bytes
        and CARD_NUMBERS[-1].encode() not in exported_bytes
    )


def test_key_rotation_is_retryable_and_only_new_key_decrypts(spark, warehouse):
    # Dummy keys for this test only.
    old_key, new_key, wrong_key = (bytes([i]) * 32 for i in range(3))
    table = warehouse[encryption.ENCRYPTED_TABLE]
    warehouse["card_transactions"].append(
        transactions(spark, *[{"card_number": card} for card in CARD_NUMBERS])
    )
    encryption.encrypt_cards(warehouse, old_key)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        encryption.rotate_key(warehouse, wrong_key, new_key)
    for after_write in (False, True):
        with stopping_at(table, after_write):
            encryption.rotate_key(warehouse, old_key, new_key)
    encryption.rotate_key(warehouse, old_key, new_key)
    assert (
        collect_sorted_values(
            encryption.read_decrypted(warehouse, new_key), "card_number"
        )
        == CARD_NUMBERS
    )
    assert "card_number" not in table.read().columns and len(
        read_stored_values(table, "card_cipher")
    ) == len(CARD_NUMBERS)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        encryption.read_decrypted(warehouse, old_key).collect()
    table.replace(
        table.read().withColumn("card_cipher", F.concat("card_cipher", F.lit(b"x")))
    )
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        encryption.read_decrypted(warehouse, new_key).collect()


@pytest.mark.parametrize(
    "column, policy", [("card_numbr", "card_number"), ("card_number", "unheard of")]
)
def test_bind_policy_rejects_unknown_column_or_policy(warehouse, column, policy):
    with pytest.raises(ValueError):
        jobs.bind_policy(warehouse, "card_transactions", column, policy)


def test_suppresses_quasi_identifiers_below_five_distinct_customers(spark):
    large_group = [{"email": f"{i}@example.com", "state": None} for i in range(5)]
    small_group = [{"email": email} for email in ["a", "A ", "b", "c", "d", None]]
    extract_df = privacy.suppress_small_groups(
        privacy.pseudonymize(credit_records(spark, *large_group, *small_group))
    )
    actual = collect_sorted_rows(
        extract_df, "suppressed", "birth_decade", "state", "employment_status"
    )
    assert (
        actual == [(False, 1990, None, "Employed")] * 5 + [(True, None, None, None)] * 6
    )


@pytest.fixture
def people(spark, warehouse):
    cards = [{"card_number": card} for card in ("11", "11", "22", "", None)]
    warehouse["card_transactions"].append(transactions(spark, *cards))
    loans = [
        {"txid": str(email), "email": email}
        for email in (" A@example.com", "b@example.com", "", None)
    ]
    warehouse["credit_lenient"].append(with_customer(credit_records(spark, *loans)))
    return warehouse


def make_requests_df(spark, request_type: str):
    rows = [(1, request_type, "11", "a@EXAMPLE.com ")] * 2
    rows += [
        (2, request_type, "11", None),
        (3, request_type, "", " "),
        (4, "OTHER", "22", None),
    ]
    return make_df(spark, TABLES["privacy_requests"], [(*row, START) for row in rows])


def test_erasure_is_idempotent_after_interrupted_writes(spark, people):
    for table_name in ("card_transactions", "credit_lenient", "erasure_receipts"):
        with stopping_at(people[table_name]):
            jobs.carry_out_erasures(people, make_requests_df(spark, "ERASURE"))
    for _ in range(2):
        receipts_df = jobs.carry_out_erasures(
            people, make_requests_df(spark, "ERASURE")
        )
        assert collect_sorted_rows(receipts_df) == [
            (1, 2, 1, 3, 3),
            (2, 2, 0, 3, 3),
            (3, 0, 0, 3, 3),
        ]
        assert collect_sorted_values(
            people["card_transactions"].read(), "card_number"
        ) == [None, "", "22"]
        assert collect_sorted_values(people["credit_lenient"].read(), "txid") == [
            "",
            "None",
            "b@example.com",
        ]
    assert "11" not in read_stored_values(people["card_transactions"], "card_number")
    assert people["credit_lenient"].superseded_files() == []


def test_erasure_matches_customer_with_duplicate_json_keys(spark, warehouse):
    customer_json = (
        '{"name": "A", "name": "B", "email": "x@example.com", "email": "a@example.com"}'
    )
    warehouse["credit_records"].append(
        credit_records(spark, {"customer_json": customer_json}, {})
    )
    jobs.carry_out_erasures(
        warehouse, make_requests_df(spark, "ERASURE"), "credit_records"
    )
    assert warehouse["credit_records"].read().count() == 1


def test_finds_residual_pii_in_raw_layers(spark):
    card = "4000000000000002"
    requests_df = make_df(
        spark,
        TABLES["privacy_requests"],
        [(1, "ERASURE", card, "ALEX@example.com"), (2, "ERASURE", "", "")],
    )
    staging_df = make_staging_df(
        spark,
        ("f", 0, make_card_json()),
        ("f", 0, make_card_json(number="")),
        ("f", 0, None),
    )
    feed_df = make_feed_df(
        spark,
        make_credit_json(),
        make_credit_json(loan_amount="rejected, but still personal"),
        "{",
    )
    query_log_df = make_df(
        spark, TABLES["query_log"], [(1, f"{card} or {card}"), (2, f"{card}0000")]
    )
    assert collect_sorted_rows(
        privacy.find_erasure_residue(requests_df, staging_df, feed_df, query_log_df)
    ) == [(1, 1, 2, 1), (2, 0, 0, 0)]


def test_access_requests_store_full_records_per_request(spark, people):
    card_row = ("card_transactions", "1", date(2026, 1, 1), 10)
    loan_row = ("credit_lenient", " A@example.com", date(2025, 1, 1), 1000)
    overview_df = jobs.answer_access_requests(people, make_requests_df(spark, "ACCESS"))
    assert collect_sorted_rows(overview_df) == [
        (1, *card_row),
        (1, *card_row),
        (1, *loan_row),
        (2, *card_row),
        (2, *card_row),
    ]
    for output_table, source_table in (
        ("access_cards", "card_transactions"),
        ("access_credit", "credit_lenient"),
    ):
        assert set(people[output_table].read().columns) >= {
            "request_id",
            *people[source_table].read().columns,
        }


def test_leak_detection_matches_only_complete_stored_card_numbers(spark):
    short_card = "4" * 13
    long_card = "5" * 19
    unknown_card = "6" * 16
    query_texts = [
        f"x{short_card}\n'{long_card}', {unknown_card}, {short_card}9, {short_card}",
        f"{long_card}5 or {unknown_card}",
        "123",
        None,
    ]
    query_log_df = make_df(
        spark,
        TABLES["query_log"],
        [
            {"query_id": query_id, "query_text": text}
            for query_id, text in enumerate(query_texts)
        ],
    )
    transactions_df = transactions(
        spark,
        *[
            {"card_number": card}
            for card in (short_card, short_card, long_card, "123", long_card + "5")
        ],
    )
    assert collect_sorted_rows(
        privacy.find_card_leaks(query_log_df, transactions_df),
        "query_id",
        "leaked_cards",
        "redacted_text",
    ) == [
        (
            0,
            2,
            f"x****MASKED****\n'****MASKED****', {unknown_card}, {short_card}9, ****MASKED****",
        )
    ]
