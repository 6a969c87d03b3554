"""Grouping of people under different spellings; all people are made up for the test."""

from pyspark.sql import functions as F

from umzug.plans.learning import misspelt_people

PEOPLE = [
    ("jana.holt@x.de", "Jana", "Holtkamp", "1980-02-01", "Am Ring", "1"),
    ("jana..holt.@x.de", "J.", "H.", None, None, None),  # e-mail with surplus dots
    ("jh@y.de", "Jana", "Holtkmap", "1980-02-01", "Weg", "9"),  # letters swapped
    ("bernd@x.de", "Bernd", "Ostermann", "1971-10-11", "Allee", "3"),
    ("b.o@y.de", "Bernd", "Ostermann", "1977-10-11", "Allee", "3"),  # wrong digit in the year
    ("amira@x.de", "Amira", "Feldmann", "1966-05-05", "Hof", "2"),
    ("hanna@x.de", "Hanna", "Feldmann", "1974-05-05", "Hof", "2"),  # sister at the same address
    ("li@x.de", "小龙", "李", "1990-01-01", None, None),
    ("wang@x.de", "芳", "王", "1990-01-01", None, None),  # another person born that day
    ("ivan@x.de", "Иван", "Смирнов", "1990-01-01", None, None),
    ("oleg@x.de", "Олег", "Кузнецов", "1990-01-01", None, None),
    ("nobody@x.de", None, None, None, None, None),
    ("noone@x.de", None, None, None, None, None),
    (None, "Jana", "Holtkamp", "1980-02-01", None, None),
]
COLUMNS = "email string, first_name string, last_name string, born string, street string, house_number string"


def test_misspelt_people_are_grouped_and_relatives_stay_apart(spark):
    users = spark.createDataFrame(PEOPLE, COLUMNS).selectExpr("*", "date(born) as birthdate")
    found = {tuple(r) for r in misspelt_people(users).collect()}
    jana, bernd = ("jana.holt@x.de", "jana..holt.@x.de", "jh@y.de"), ("bernd@x.de", "b.o@y.de")
    assert found == {(e, min(group), len(group)) for group in (jana, bernd) for e in group}
    assert misspelt_people(users.limit(0)).count() == 0


def test_short_names_are_grouped_where_the_address_agrees(spark):
    people = [
        ("max.berg@x.de", "Max", "Berg", "1985-03-03", "Gasse", "4"),
        ("mb@y.de", "Max", "Berg", "1985-03-03", "Gasse", "4"),
        ("m.berg@z.de", "Maks", "Berg", "1985-03-03", "Gasse", "4"),  # too far from Max, two letters
        ("berg@z.de", "Max", "Bergh", "1985-03-03", "Gasse", "4"),  # one letter more
        ("max@q.de", "Max", "Berg", "1985-03-03", "Chaussee", "7"),  # another person of that name
        ("li@x.de", "Li", "Wu", "1990-01-01", "Hof", "2"),
        ("li.wu@y.de", "Li", "Wu", "1990-01-01", "Hof", "2"),
        ("fang@x.de", "芳", "王", "1990-01-01", "Hof", "3"),
        ("li.wang@x.de", "丽", "王", "1990-01-01", "Hof", "3"),  # twin sister
        ("a@x.de", None, "Kim", "1990-01-01", "Hof", "5"),
        ("b@x.de", None, "Kim", "1990-01-01", "Hof", "5"),  # nothing says that they are one
    ]
    users = spark.createDataFrame(people, COLUMNS).selectExpr("*", "date(born) as birthdate")
    found = {tuple(r) for r in misspelt_people(users).collect()}
    groups = ("max.berg@x.de", "mb@y.de", "berg@z.de"), ("li@x.de", "li.wu@y.de")
    assert found == {(e, min(group), len(group)) for group in groups for e in group}


def test_people_are_read_once(spark):
    """A user has dozens of keys, so they are made and moved once, not again for every step of the search."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # Made-up people; the first two are one person with a letter missing.
    people = [("a@x.test", "Mustermann", "Annegret"), ("b@x.test", "Mustermann", "Anegret"), ("c@x.test", "Beispiel", "Konrad")]
    rows = spark.sparkContext.parallelize(people, 1).map(counted)
    users = spark.createDataFrame(rows, "email string, last_name string, first_name string").select(
        "*", F.lit("1980-02-03").cast("date").alias("birthdate"), *[F.lit(None).cast("string").alias(c) for c in ("street", "house_number")])
    found = {(r["email"], r["cluster"], r["size"]) for r in misspelt_people(users).collect()}
    assert found == {("a@x.test", "a@x.test", 2), ("b@x.test", "a@x.test", 2)}
    assert read.value == len(people)
