"""Linked customer records on made-up customers, some of whom move to another clinic."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clinicscope.operators import insights, linkage

START = dt.date(2016, 1, 1)
FIRST = ["Ana", "Bo", "Cleo", "Dário", "Eva", "Finn", "Gus", "Hana", "Ivo", "Jule", "Kai", "Léa", "Mira", "Nils", "Ola", "Pia", "Rhea", "Siân"]


def made_up(people, movers, seed):
    """Tables in which the first ``movers`` people have a second record, 100,000 keys on."""
    rng = random.Random(seed)
    ends = ["tar", "mon", "vell", "rick", "dan", "sol", "fen", "quist", "ram", "lund"]
    customers, lines = [], []
    for k in range(people):
        name = f"{rng.choice(FIRST)} {rng.choice(ends).title()}{"".join(rng.choices(ends, k=3))}"
        begin = rng.randrange(2500)
        length = rng.randrange(30, 900)

        def buy(customer, animal, since, until):
            for day in {since, until, *(rng.randint(since, until) for _ in range(4))}:
                lines.append((customer, animal, int((START + dt.timedelta(days=day)).strftime("%Y%m%d"))))

        customers.append((k, name))
        buy(k, k, begin, begin + length)
        if k < movers:
            first, last = name.split(" ")
            again = rng.choice([name, name.upper(), f"{last}, {first}", name.replace("a", "á"), f" {first}  {last}"])
            customers.append((100_000 + k, again))
            moved = begin + length + rng.randrange(1, 80)
            buy(100_000 + k, k if rng.random() < 0.6 else 100_000 + k, moved, moved + 200)
        elif rng.random() < 0.05:  # somebody of the household pays for the animal
            customers.append((200_000 + k, f"Zoe {name.split(' ')[1]}"))
            buy(200_000 + k, k, begin, begin + length)
    rng.shuffle(customers)
    return customers, lines


def tables(spark, customers, lines):
    days = [(int(d.strftime("%Y%m%d")), dt.datetime(d.year, d.month, d.day)) for d in (START + dt.timedelta(days=i) for i in range(4300))]
    return {"d_customer": spark.createDataFrame(customers, "customer_tk long, name string"),
            "f_sales": spark.createDataFrame(lines, "customer_tk long, patient_tk long, invoice_date_tk int"),
            "d_date": spark.createDataFrame(days, "date_tk int, date_field timestamp_ntz")}


def test_moved_customers_are_found(spark):
    t = tables(spark, *made_up(4000, 300, 1))
    found = {r.customer_tk: r.person_tk for r in linkage.link_records(t).collect()}
    linked = {(k, p) for k, p in found.items() if k != p}
    right = {(100_000 + k, k) for k in range(300)}
    assert len(linked & right) >= 0.95 * len(right)
    assert len(linked & right) >= 0.97 * len(linked)


def test_equal_names_alone_link_nobody(spark):
    found = linkage.link_records(tables(spark, *made_up(4000, 0, 2))).where("records > 1").count()
    assert found <= 8  # of about 50 pairs with one name


def test_odd_records(spark):
    customers = [(1, None), (1, "Ana Tar"), (2, ""), (3, "ANA TAR"), (None, "Ana Tar"), (4, "?!"), (5, "Ana Tar"), (5, "Ana Tar")]
    lines = [(1, 9, 20160105), (3, 9, 20160301), (None, 9, 20160301), (2, None, None), (77, 9, 20160401)]
    rows = linkage.link_records(tables(spark, customers, lines)).collect()
    assert sorted(r.customer_tk for r in rows) == [1, 2, 3, 4, 5]
    assert linkage.link_records(tables(spark, [], [])).collect() == []


@pytest.mark.parametrize("name, words", [("  VESNA, Notál ", ["notal", "vesna"]), ("Notal Vesna", ["notal", "vesna"]), ("-", []), (None, None)])
def test_name_words(spark, name, words):
    assert spark.range(1).select(linkage.name_words(F.lit(name).cast("string"))).first()[0] == words


def test_a_moved_customer_is_not_reported_as_lapsed(spark):
    days = [dt.datetime(2019, 3, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 9, 1), dt.datetime(2021, 6, 1)]
    sales = spark.createDataFrame([(i, [7, 7, 8, 8][i], 1, d) for i, d in enumerate(days)],
                                  "sale_id long, customer_tk long, clinic_tk long, invoice_date timestamp_ntz")
    persons = spark.createDataFrame([(7, 7), (8, 7)], "customer_tk long, person_tk long")

    def lapsed(lines):
        return insights.lapsed_customer_sets(lines, 2019, dt.date(2022, 1, 1), 8).count()

    assert lapsed(sales) > 0
    assert lapsed(linkage.by_person(sales, persons)) == 0
    assert linkage.by_person(sales, persons).columns == sales.columns
