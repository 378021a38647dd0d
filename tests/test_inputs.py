import pytest

from franchise.sources.tables import ACCOUNT_SCHEMA, REVISION_SCHEMA, typed_accounts, typed_revisions


def test_names_decode_unchanged(spark):
    # Made-up names: composed and decomposed forms, trailing space, emoji.
    names = ["Zoë ", "Zoë", "zoë", "🙂x"]
    df = spark.createDataFrame([(i, n.encode(), 1, "") for i, n in enumerate(names)], ACCOUNT_SCHEMA)
    got = [r.user_name for r in typed_accounts(df).orderBy("user_id").collect()]
    assert got == names


def test_invalid_utf8_raises(spark):
    df = spark.createDataFrame([(1, b"\xff\xfeab", 3, None)], ACCOUNT_SCHEMA)
    with pytest.raises(Exception):
        typed_accounts(df).collect()


def test_repeated_deliveries_count_once(spark):
    rows = [(1, 5, 7, "20240101000000", False, None), (2, 5, 7, "20240102000000", True, 10)]
    df = spark.createDataFrame(rows + rows[:1], REVISION_SCHEMA)
    got = typed_revisions(df).orderBy("rev_id").collect()
    assert [r.rev_id for r in got] == [1, 2] and got[0].rev_len is None


def test_impossible_timestamp_raises(spark):
    df = spark.createDataFrame([(1, 1, 1, "20231301000000", False, None)], REVISION_SCHEMA)
    with pytest.raises(Exception):
        typed_revisions(df).collect()


def test_text_arriving_as_bytes(spark):
    from datetime import datetime

    from franchise.sources.tables import parsed_revisions

    revs = spark.createDataFrame([(1, 1, 1, b"20240101000000", False, None)],
                                 "rev_id bigint, rev_page bigint, rev_actor bigint, rev_timestamp binary, "
                                 "rev_minor_edit boolean, rev_len bigint")
    assert parsed_revisions(revs).first().ts == datetime(2024, 1, 1)
    accounts = spark.createDataFrame([(1, "Zoë", 3, b"20080101000000")],
                                     "user_id bigint, user_name string, user_editcount bigint, user_registration binary")
    row = typed_accounts(accounts).first()
    assert row.user_name == "Zoë" and row.registration == datetime(2008, 1, 1)
