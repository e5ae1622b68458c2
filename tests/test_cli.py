"""End-to-end CLI tests using synthetic input files."""

import pytest

from readdress.cli import main
from readdress.plans.migration import migrate
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    FEED_HEADERS,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
)
from readdress.sources.catalog import Database
from readdress.sources.tables import table_path
from tests.support import to_row_multiset, ids, keys, rows


def test_extract_migrate_purge_undo_and_clean_up(spark, small_shop, tmp_path, capsys):
    def run_cli(command):
        return main([*command.split(), "--database", "cli_shop"], spark)

    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        "|".join(FEED_HEADERS) + "\n1|Norte 1|Azul|7300|\nx|Sur 2|Azul|7300|\n"
    )
    customers_path, addresses_path = (
        table_path(small_shop, table) for table in (CUSTOMERS, ADDRESSES)
    )
    assert (
        run_cli(f"init --customers {customers_path} --addresses {addresses_path}") == 0
    )
    database = Database(spark, "cli_shop")
    initial_rows = [
        to_row_multiset(table) for table in database.read_all(CUSTOMERS, ADDRESSES)
    ]

    feed_args = f"--feed {feed_path} --feed-sep |"
    assert run_cli(f"extract {feed_args} --out {tmp_path}/found") == 0
    migrate_command = f"migrate --run-id june {feed_args} --export {tmp_path}/found/customers --country UY"
    assert run_cli(migrate_command) == 1
    assert "1 have an unreadable buyer id" in capsys.readouterr().err
    assert run_cli(f"{migrate_command} --on-reject skip") == 0
    assert run_cli("verify --run-id after_june --of june") == 0

    assert run_cli("purge --run-id tidy --after june") == 0
    customer_addresses = database.read(ADDRESSES).filter("parent_id = 1")
    assert rows(customer_addresses, "entity_id", "street", "country_id") == [
        (16, "Norte 1", "UY")
    ]
    assert run_cli("verify --run-id after_tidy --of june") == 1

    assert run_cli("undo --run-id untidy --of tidy --enforce") == 0
    assert run_cli("undo --run-id unjune --of june --enforce") == 0
    assert [
        to_row_multiset(table) for table in database.read_all(CUSTOMERS, ADDRESSES)
    ] == initial_rows

    assert run_cli("resume --run-id june") == 1
    assert run_cli("cleanup --run-id june") == 0
    assert "dropped cli_shop.new_address_ids__june" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["extract --out {}/out", "rehearse"])
def test_command_fails_on_wrong_separator(spark, database, tmp_path, capsys, command):
    (tmp_path / "feed.csv").write_text(
        ";".join(FEED_HEADERS) + "\n1;Norte 1;Azul;7300;\n"
    )
    options = f"--database {database.name} --feed {tmp_path}/feed.csv --feed-sep ,"
    assert main(f"{command.format(tmp_path)} {options}".split(), spark) == 1
    assert "feed.csv (bad_header)" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_query_writes_full_result(spark, small_shop, tmp_path):
    output_path = str(tmp_path / "buyers")
    assert (
        main(
            ["query", "distinct_keys", "--tables", small_shop, "--out", output_path],
            spark,
        )
        == 0
    )
    assert keys(spark.read.parquet(output_path)) == [1, 2, 3, 5, 99]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "ledger_audit: Per ledger key" in capsys.readouterr().out
