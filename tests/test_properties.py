"""Properties: partitioning does not change results; loading rows again changes nothing."""

from umzug.plans.model import Migration, merge_people


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            m = Migration.from_folder(spark, odd_dir)
            results.append((_rows(m.users), _rows(m.likes), _rows(m.messages), _rows(m.hobby_preferences)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_loading_the_same_rows_again_changes_nothing(spark, odd_dir):
    m = Migration.from_folder(spark, odd_dir)
    once = merge_people(m.accepted_sheet, m.xml_people)
    twice = merge_people(m.accepted_sheet.unionByName(m.accepted_sheet), m.xml_people.unionByName(m.xml_people))
    assert _rows(once) == _rows(twice)
