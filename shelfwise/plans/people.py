"""Customers and web accounts that are probably one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import conform
from shelfwise.operators.components import with_least_reachable
from shelfwise.session import materialize
from shelfwise.sources.tables import Extract

PHONE_DIGITS = 8
EDITS = 2  # between names that may be one
FEW = 20  # names of one phone that are compared directly


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def similar_names(names: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of rows (phone, name, node) with one phone whose names are at most `edits` apart.

    Where a phone has many names (a shop's own number, say), only names that
    share a part are compared: of edits + 1 parts of the shorter name one must
    stand in the other, shifted by `edits` characters at most.
    """
    sized = names.withColumn("names", F.count("*").over(Window.partitionBy("phone")))
    few, many = sized.where(F.col("names") <= FEW), materialize(sized.where(F.col("names") > FEW))
    left, right = names.select("phone", F.col("name").alias("name_a"), F.col("node").alias("a")), ["phone", F.col("name").alias("name_b"), F.col("node").alias("b")]
    direct = few.select(*right).join(left, "phone").where(F.col("a") < F.col("b"))

    parts = edits + 1

    def pieces(choices: list[tuple[int, int, int]]) -> Column:
        """Parts of a name, each with its length taken as so many characters shorter, and moved by a shift."""
        chosen = F.array(*[F.struct(F.lit(less).alias("less"), F.lit(part).alias("part"), F.lit(shift).alias("shift")) for less, part, shift in choices])

        def piece(c: Column) -> Column:
            size = F.length("name") - c["less"]
            begin, end = (F.floor(size * (c["part"] + k) / parts).cast("int") for k in (0, 1))
            letters = F.substring("name", F.greatest(begin + c["shift"], F.lit(0)) + 1, end - begin)
            return F.struct(size.alias("size"), c["part"].alias("part"), letters.alias("letters"))

        return F.array_distinct(F.transform(chosen, piece))

    own = pieces([(0, part, 0) for part in range(parts)])
    others = pieces([(less, part, shift) for less in range(edits + 1) for part in range(parts) for shift in range(-edits, edits + 1)])
    short = many.select("phone", F.col("name").alias("name_a"), F.col("node").alias("a"), F.explode(own).alias("piece"))
    long = many.select("phone", F.col("name").alias("name_b"), F.col("node").alias("b"), F.explode(others).alias("piece"))
    shared = short.join(long, ["phone", "piece"]).where("a != b").drop("piece")
    pairs = direct.select("name_a", "name_b", "a", "b").unionByName(shared.select("name_a", "name_b", "a", "b"))
    return pairs.where(F.levenshtein("name_a", "name_b", edits) >= 0).select("a", "b").distinct()


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer and web account that shares a person with others, and the person's first record.

    Records belong together if they share a tax id, or the last digits of
    their phones and nearly the same name, directly or through others.
    """
    x = Extract(spark, root)
    node = lambda source, key: F.struct(F.lit(source).alias("source"), F.col(key).alias("id")).alias("node")
    records = x.shoppers.select(node("shop", "customer_id"), "name", "phone", F.array("cpf", "cnpj").alias("tax_ids")).unionByName(
        x.web_accounts.select(node("web", "account_id"), "name", "phone", F.array("tax_id").alias("tax_ids"))
    )
    taxed = records.select("node", F.explode("tax_ids").alias("tax_id")).withColumn("tax_id", _digits(F.col("tax_id"))).where(F.length("tax_id").isin(11, 14))
    by_tax_id = taxed.join(taxed.groupBy("tax_id").agg(F.min("node").alias("first")), "tax_id").select(F.col("node").alias("a"), F.col("first").alias("b"))

    digits = _digits(F.col("phone"))
    name = F.lower(F.trim(F.regexp_replace("name", " +", " ")))
    named = records.select("node", F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"), name.alias("name")).where("phone is not null and name != ''")
    # Equal names meet in their first record, so that only different names are compared.
    first = materialize(named.groupBy("phone", "name").agg(F.min("node").alias("first")))
    same_name = named.join(first, ["phone", "name"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    links = by_tax_id.unionByName(same_name).unionByName(similar_names(first.withColumnRenamed("first", "node")))

    people = with_least_reachable(links)
    members = people.groupBy("least").agg(F.count("*").alias("members"))
    return conform(
        people.join(members, "least").select("node.source", F.col("node.id").alias("record_id"), F.col("least.source").alias("person_source"), F.col("least.id").alias("person_id"), "members"),
        "source string, record_id bigint, person_source string, person_id bigint, members bigint",
    )
