"""Key, reference-chain and rule-configuration audits."""

import pytest

from ledgerlint.jobs import audit as Aj

from sql_compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_key_audit_and_orphans_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(Aj.primary_key_audit(spark, folder), folder, Aj.PRIMARY_KEY_AUDIT_SQL)
    assert_same_rows(Aj.cascading_orphans(spark, folder), folder, Aj.CASCADING_ORPHANS_SQL)


def test_rule_config_problems(spark, sf001):
    got = {(r.rule_id, r.problem) for r in Aj.rule_config_audit(spark, sf001).collect()}
    assert (313, "unknown_rule_type") in got
    assert (112, "malformed_parameters") in got
    assert (204, "non_text_allowed_value") in got
    assert (311, "unknown_check_name") in got
    assert (501, "unknown_table") in got


def test_parameters_keep_written_numbers(spark, sf001):
    rows = {r.rule_id: r for r in Aj.parse_rule_parameters(spark, sf001).collect()}
    assert rows[302].max_text == "100" and rows[303].max_text == "100.0"
    assert rows[112].parameters_state == "malformed" and rows[101].parameters_state == "absent"
    assert rows[204].allowed_values == ["Hardware", "Software", "Service"]
    assert rows[111].trim is True and rows[101].trim is None


def test_unruled_columns_exclude_checked(spark, sf001):
    got = {(r.table_name, r.column_name) for r in Aj.unruled_columns(spark, sf001).collect()}
    assert ("accounts", "customer_name") not in got
    assert ("prices", "product_id") not in got  # checked through a foreign-key rule
    assert ("prices", "eff_date") in got
