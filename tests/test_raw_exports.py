"""Tests for jobs on external CSV exports with missing columns, no IDs and mixed time formats."""

import pytest

from tests.support import index_by_key, override_spark_conf
from tillwatch.cli import JOBS
from tillwatch.sources.tables import TIME_FORMATS_SETTING

TRANSACTIONS = """\
id_user,timestamp_tr,card_type,amount,status,error_group,card_mask_hash,card_country,\
payment_country,transaction_type
1,2025-01-01T12:30+02:00,prepaid,5,success,,A,DE,DE,card
1,2025-01-01 10:30:00,debit,5,fail,,A,DE,DE,wallet
2,{time},NA,1,fail,cvv,B,FR,DE,card
"""


def write_exports(data_dir, timestamp="2025-01-01T11:00"):
    users = "".join(f"DE,{n},2025-01-01T10:00,{n % 2}\n" for n in range(1, 11))
    data_dir.mkdir()
    for split in ("train", "test"):
        (data_dir / f"{split}_users.csv").write_text(
            f"reg_country,id_user,timestamp_reg,is_fraud\n{users}"
        )
        (data_dir / f"{split}_transactions.csv").write_text(
            TRANSACTIONS.format(time=timestamp)
        )
    return str(data_dir)


def test_non_iso_timestamp_fails_unless_format_is_configured(spark, tmp_path):
    data_dir = write_exports(tmp_path / "in", "01.01.2025 10:45")
    with pytest.raises(Exception, match="Cannot read '01.01.2025 10:45' as timestamp"):
        JOBS["user_first_activity"](spark, data_dir).collect()
    with override_spark_conf(
        spark, {TIME_FORMATS_SETTING: "yyyyMMdd|dd.MM.yyyy HH:mm"}
    ):
        users = index_by_key(JOBS["user_first_activity"](spark, data_dir), "id_user")
    assert users[2]["mins_to_first_trans"] == 45
