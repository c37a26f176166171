"""Test that catalog writes are atomic and that schema changes require an explicit opt-in."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_rows
from tillhouse.operators.frames import create_small_df
from tillhouse.sources.catalog import Catalog, MissingTableError, SchemaChangeError
from tillhouse.sources.partitions import filter_partitions
from tillhouse.sources.scratch import materialize, materialize_briefly, new_scratch_path
from tillhouse.sources.tables import Database

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def numbers(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "n int")


def months(spark, *rows):
    return create_small_df(spark, rows, "n int, month date")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_overwrites_all_rows(spark, tmp_path, file_format):
    gold = Catalog(
        spark, f"shop_{file_format}", str(tmp_path / "it's 100% here"), file_format
    ).gold
    for values in ([1, 1, None], [2], [], [3, 4]):
        assert gold.write("t", numbers(spark, *values)) == len(values)
        assert (
            collect_sorted_rows(gold["t"])
            == collect_sorted_rows(spark.table(gold.qualified("t")))
            == [(value,) for value in values]
        )


def test_attach_registers_tables_missing_from_metastore(spark, catalog):
    catalog.gold.write("t", numbers(spark, 1))
    catalog.silver.write(
        "by_month", months(spark, (1, JUNE), (2, None)), partition_by=["month"]
    )
    for layer in (catalog.gold, catalog.silver):
        for table in layer.tables():
            spark.sql(f"DROP TABLE {layer.qualified(table)}")

    reopened = Catalog(spark, catalog.name, catalog.root.uri)
    reopened.attach()
    assert collect_sorted_rows(spark.table(reopened.silver.qualified("by_month"))) == [
        (1, JUNE),
        (2, None),
    ]
    with pytest.raises(SchemaChangeError):
        reopened.gold.write("t", months(spark))


def test_schema_change_is_rejected_with_all_differences_listed(spark, catalog):
    catalog.gold.write(
        "t", create_small_df(spark, [(1, 2, 3)], "kept int, retyped int, dropped int")
    )
    changed_df = create_small_df(
        spark, [(4, "5", 6)], "kept int, retyped string, added int"
    )
    with pytest.raises(
        SchemaChangeError,
        match=r"retyped \(int -> string\), dropped \(int -> absent\), added",
    ):
        catalog.gold.write("t", changed_df)
    assert collect_sorted_rows(catalog.gold["t"]) == [(1, 2, 3)]

    catalog.gold.write("t", changed_df, replace_schema=True)
    assert collect_sorted_rows(spark.table(catalog.gold.qualified("t"))) == [
        (4, "5", 6)
    ]


def test_column_reordering_is_not_a_schema_change(spark, catalog):
    catalog.gold.write("t", create_small_df(spark, [(1, 2)], "a int, b int"))
    catalog.gold.write("t", create_small_df(spark, [(4, 3)], "b int, a int"))
    assert collect_sorted_rows(catalog.gold["t"]) == [(3, 4)]


def test_failed_write_leaves_table_unchanged(spark, catalog):
    catalog.gold.write("t", numbers(spark, 1))
    failing_df = spark.range(9).selectExpr(
        "int(if(id = 8, raise_error('broken source'), id)) AS n"
    )
    with pytest.raises(Exception, match="broken source"):
        catalog.gold.write("t", failing_df)
    assert (
        collect_sorted_rows(catalog.gold["t"])
        == collect_sorted_rows(spark.table(catalog.gold.qualified("t")))
        == [(1,)]
    )


def test_draft_is_not_visible_until_published(spark, catalog):
    catalog.gold.write("t", numbers(spark, 1))
    draft = catalog.gold.draft("t", catalog.gold["t"].withColumn("n", col("n") + 1))
    assert (
        collect_sorted_rows(catalog.gold["t"]),
        collect_sorted_rows(catalog.gold.read(draft.version)),
    ) == ([(1,)], [(2,)])
    catalog.gold.publish(draft.version)
    assert collect_sorted_rows(catalog.gold["t"]) == [(2,)]


def test_interrupted_publish_keeps_previous_version(spark, catalog):
    catalog.gold.write("t", numbers(spark, 1))
    draft = catalog.gold.draft("t", numbers(spark, 2))
    (catalog.gold.root / "t" / f"{draft.version.folder}.json").write_text("")
    assert collect_sorted_rows(catalog.gold["t"]) == [(1,)]


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, catalog):
    silver = catalog.silver
    silver.write(
        "t", months(spark, (1, JUNE), (2, JULY), (3, None)), partition_by=["month"]
    )
    july_dir = (
        Path(silver.location(silver.published("t")).uri.removeprefix("file:"))
        / f"month={JULY}"
    )
    original_mtimes = {file: file.stat().st_mtime_ns for file in july_dir.iterdir()}

    silver.write_partitions("t", months(spark, (4, JUNE)), [(str(JUNE),), (None,)])
    assert (
        collect_sorted_rows(silver["t"])
        == collect_sorted_rows(spark.table(silver.qualified("t")))
        == [(2, JULY), (4, JUNE)]
    )
    silver.write_partitions("t", months(spark, (5, None)), [(str(JUNE),), (None,)])
    assert collect_sorted_rows(silver["t"]) == [(2, JULY), (5, None)]
    assert {
        file: file.stat().st_mtime_ns for file in july_dir.iterdir()
    } == original_mtimes


def test_filter_partitions_prunes_other_partitions(spark, catalog):
    catalog.silver.write(
        "t", months(spark, (1, JUNE), (2, JULY), (3, None)), partition_by=["month"]
    )
    (july_file,) = (
        file for file in catalog.silver["t"].inputFiles() if str(JULY) in file
    )
    Path(july_file.removeprefix("file://")).write_text(
        "damaged on purpose for the test"
    )
    assert collect_sorted_rows(
        filter_partitions(catalog.silver["t"], ["month"], [(str(JUNE),), (None,)])
    ) == [(1, JUNE), (3, None)]


def test_full_overwrite_drops_stale_partitions(spark, catalog):
    for row in [(1, JUNE), (2, JULY), (3, JULY)]:
        catalog.silver.write("t", months(spark, row), partition_by=["month"])
        assert collect_sorted_rows(spark.table(catalog.silver.qualified("t"))) == [row]


def test_overwrite_with_same_schema_preserves_table_properties(spark, catalog):
    catalog.gold.write("t", numbers(spark, 1))
    spark.sql(
        f"ALTER TABLE {catalog.gold.qualified('t')} SET TBLPROPERTIES (steward = 'finance')"
    )
    catalog.gold.write("t", numbers(spark, 2))
    assert ("steward", "finance") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {catalog.gold.qualified('t')}")
    )


@pytest.mark.parametrize("is_external", [False, True])
def test_write_does_not_drop_unowned_table_with_same_name(
    spark, catalog, tmp_path, is_external
):
    spark.sql(f"CREATE DATABASE {catalog.gold.database}")
    write_options = {"path": str(tmp_path / "theirs")} if is_external else {}
    numbers(spark, 7).write.saveAsTable(catalog.gold.qualified("t"), **write_options)
    with pytest.raises(ValueError, match="did not create"):
        catalog.gold.write("t", numbers(spark, 1))
    assert collect_sorted_rows(spark.table(catalog.gold.qualified("t"))) == [(7,)]


def test_missing_table_error_includes_table_name(catalog):
    assert "t" not in catalog.silver
    with pytest.raises(MissingTableError, match="_silver.t"):
        catalog.silver["t"]


@pytest.mark.parametrize("name", ["", "a.b", "../up", "x; DROP TABLE y"])
def test_name_validation_prevents_path_traversal_and_sql_injection(spark, name):
    with pytest.raises(ValueError, match="not a valid name"):
        Catalog(spark, name)


def test_database_source_supports_table_name_mapping(spark, catalog):
    catalog.bronze.write("item", numbers(spark, 1))
    assert collect_sorted_rows(
        Database(spark, catalog.bronze.database, {"item_dim": "item"})["item_dim"]
    ) == [(1,)]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(numbers(spark, 1)).inputFiles()
    )


def test_temporary_materialization_cleans_up_only_its_own_files(spark):
    retained_df = materialize(numbers(spark, 1))
    with materialize_briefly(retained_df) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert collect_sorted_rows(retained_df) == [(1,)]


def test_truncated_manifest_falls_back_to_previous_version(spark, catalog):
    for value in (1, 2):
        catalog.gold.write("numbers", numbers(spark, value))
    manifest_path = (
        Path(catalog.gold.root.uri.removeprefix("file:")) / "numbers" / "green.json"
    )
    manifest_path.write_text(manifest_path.read_text()[:20])
    assert collect_sorted_rows(catalog.gold["numbers"]) == [(1,)]


def test_local_default_root_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        Catalog(spark, "shop")
