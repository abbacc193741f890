"""Which accounts belong together: those of one customer, and those that share rare payees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions.text import fold, fold_letters
from txnwatch.operators.graph import connected_components
from txnwatch.session import save


#: Characters from which on a name is cut into thirds.
LONG_NAME = 40


def _allowed_changes(length: Column) -> Column:
    """How many changes names may differ by, given the length of the shorter one."""
    return F.when(length >= 10, 2).when(length >= 5, 1).otherwise(0)


def _shortened(name: Column) -> Column:
    """The name and what is left of it without any one or, if it is long, any two characters."""

    def without_one(text: Column) -> Column:
        cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
        return F.transform(F.sequence(F.lit(1), F.char_length(text)), cut)

    none, changes = F.array().cast("array<string>"), _allowed_changes(F.char_length(name))
    once = F.when(changes >= 1, without_one(name)).otherwise(none)
    twice = F.when(changes == 2, F.flatten(F.transform(once, without_one))).otherwise(none)
    return F.array_distinct(F.concat(F.array(name), once, twice))


def _thirds(name: Column) -> Column:
    """The first, middle and last third of a name, as names up to two characters shorter cut them.

    Two changes leave one of three parts whole. A whole middle part may have moved by two.
    """

    def parts(length: Column) -> Column:
        size = F.floor(length / 3).cast("int")
        middle = F.transform(F.sequence(F.lit(-1), F.lit(3)), lambda shift: F.concat(F.lit("m"), F.substring(name, size + shift, size)))
        ends = F.array(F.concat(F.lit("a"), F.substring(name, F.lit(1), size)), F.concat(F.lit("z"), F.right(name, size)))
        return F.transform(F.concat(ends, middle), lambda part: F.concat(length.cast("string"), part))

    n = F.char_length(name)
    return F.flatten(F.transform(F.sequence(n - 2, n), parts))


def _common_forms(name: Column) -> Column:
    """Forms of a name of which two names that are alike have one in common.

    The ways to shorten a name grow with the square of its length, so long names are cut into thirds.
    """
    none, n = F.array().cast("array<string>"), F.char_length(name)
    short = F.when(n < LONG_NAME + 2, _shortened(name)).otherwise(none)
    return F.array_distinct(F.concat(short, F.when(n >= LONG_NAME, _thirds(name)).otherwise(none)))


def same_customer_accounts(acc: DataFrame) -> DataFrame:
    """Pairs of accounts whose holders' names are alike, so that they may belong to one customer.

    Names compare without case and accents and with single spaces. They are alike if few
    characters have to be inserted, removed or replaced to make them equal: up to 2 if the
    shorter has at least 10, up to 1 if it has at least 5, otherwise none. ``same_city``
    says whether the home cities are equal in the same sense.

    Names that are n changes apart become equal by removing up to n characters from each. So
    every distinct name is written once for each way to shorten it, only names with such a
    form in common are compared, and no pair is missed. Long names are cut into parts instead.
    """
    spaced = F.regexp_replace(fold_letters(F.col("customer_name")), r"[\s\u0085\p{Z}]+", " ")
    people = acc.select("account_id", F.trim(spaced).alias("name"), fold(F.col("city")).alias("home"))
    people = save(people.where(F.col("name") != ""))
    forms = people.select("name").distinct().select("name", F.explode(_common_forms(F.col("name"))).alias("form"))
    forms = save(forms.select("name", F.xxhash64("form").alias("form")))
    met = forms.join(forms.withColumnRenamed("name", "other"), "form").where("name < other").select("name", "other").distinct()
    shorter = F.least(F.char_length("name"), F.char_length("other"))
    alike = met.withColumn("changes", F.levenshtein("name", "other", 2))
    alike = alike.where(F.col("changes").between(0, _allowed_changes(shorter)))
    equal = people.select("name", F.col("name").alias("other"), F.lit(0).alias("changes")).distinct()
    left = people.select(F.col("account_id").alias("x"), "name", F.col("home").alias("x_home"))
    right = people.select(F.col("account_id").alias("y"), F.col("name").alias("other"), F.col("home").alias("y_home"))
    pairs = alike.unionByName(equal).join(left, "name").join(right, "other")
    # A pair of equal names is met in both orders, one of different names in one.
    return pairs.where((F.col("name") != F.col("other")) | (F.col("x") < F.col("y"))).select(
        F.least("x", "y").alias("account_id_a"),
        F.greatest("x", "y").alias("account_id_b"),
        "changes",
        F.coalesce(F.col("x_home") == F.col("y_home"), F.lit(False)).alias("same_city"),
    )


def linked_account_groups(tx: DataFrame, max_accounts: int = 50) -> DataFrame:
    """Groups of accounts tied together by flagged payments at merchants that few accounts use.

    A merchant is rare if at most ``max_accounts`` accounts have a transaction there.
    Accounts with a flagged transaction at the same rare merchant are linked, and a group is
    all that links reach. One row per linked account, with the smallest account of its group, the
    group's size, and the number of rare merchants that link accounts of the group.

    A merchant links its accounts through the smallest of them, so no pairs are spelt out.
    """
    payers = tx.where(F.col("merchant").isNotNull()).groupBy("merchant", "account_id")
    payers = save(payers.agg(F.bool_or(F.coalesce(F.col("is_flagged") == 1, F.lit(False))).alias("flagged")))
    rare = payers.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("flagged").alias("linked"), F.min(F.when(F.col("flagged"), F.col("account_id"))).alias("first")
    )
    rare = save(rare.where((F.col("accounts") <= max_accounts) & (F.col("linked") > 1)).select("merchant", "first"))
    links = payers.where("flagged").join(rare, "merchant").select(F.col("account_id").alias("a"), F.col("first").alias("b"))
    groups = save(connected_components(links))
    merchants = rare.join(groups, rare["first"] == groups["node"]).groupBy("root").agg(F.count(F.lit(1)).alias("linking_merchants"))
    sizes = groups.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_accounts"))
    return (
        groups.join(sizes.join(merchants, "root"), "root")
        .select(F.col("node").alias("account_id"), "group_id", "group_accounts", "linking_merchants")
    )
