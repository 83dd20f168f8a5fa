"""Finding the record meant by an id that leads nowhere: a loan's borrower, or a payment's loan."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import money, strict_date
from loanbook.schemas import REPAYMENT_FIELDS

#: Names at most so many edits apart may be the same person's.
MOST_EDITS = 2


def comparable(text: str | Column) -> Column:
    """Lower case, white space as single spaces, none at the ends."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"(?U)\s+", " "), "^ | $", "")


def _cut(length: Column, part: int) -> Column:
    return F.floor(length * part / (MOST_EDITS + 1)).cast("int")


def _parts(name: Column) -> Column:
    """A name cut into one part more than there may be edits, each with its number and the name's length."""
    size = F.length(name)
    return F.array(
        *(F.struct(size.alias("size"), F.lit(n).alias("part"), F.substring(name, _cut(size, n) + 1, _cut(size, n + 1) - _cut(size, n)).alias("letters")) for n in range(MOST_EDITS + 1))
    )


def _probes(name: Column) -> Column:
    """What the unchanged part of any name within reach of ``name`` may be: its letters, moved by as many places as there may be edits."""
    reach = range(-MOST_EDITS, MOST_EDITS + 1)

    def probe(size: Column, part: int, move: int) -> Column:
        start, width = _cut(size, part) + move, _cut(size, part + 1) - _cut(size, part)
        return F.when(
            (size >= 0) & (start >= 0) & (start + width <= F.length(name)),
            F.struct(size.alias("size"), F.lit(part).alias("part"), F.substring(name, start + 1, width).alias("letters")),
        )

    found = [probe(F.length(name) + more, part, move) for more in reach for part in range(MOST_EDITS + 1) for move in reach]
    return F.array_distinct(F.array_compact(F.array(*found)))


def likely_borrowers(orphans: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """For each of ``orphans`` (load_date, LoanID, BorrowerID), the customers whose name is closest to the stored borrower's.

    ``customers`` (load_date, CustomerID, CustomerName, State) must live in the state that
    the active ``history`` row of the loan has. Two names within reach of each other
    share one unchanged part, so only customers that share one are compared.
    """
    stored = history.where("ActiveInd = 'Y'").select("LoanID", comparable("CustomerName").alias("stored"), comparable("CustomerState").alias("state")).distinct()
    asked = orphans.select("load_date", "LoanID").distinct().join(stored, "LoanID").where("stored IS NOT NULL AND state IS NOT NULL")
    there = customers.select("load_date", "CustomerID", comparable("CustomerName").alias("name"), comparable("State").alias("state"))
    there = there.where("name IS NOT NULL AND state IS NOT NULL").distinct()
    asked, there = asked.select("*", F.inline(_probes(F.col("stored")))), there.select("*", F.inline(_parts(F.col("name"))))
    pairs = asked.join(there, ["load_date", "state", "size", "part", "letters"]).withColumn("edits", F.levenshtein("stored", "name", MOST_EDITS))
    found = pairs.where("edits >= 0").groupBy("load_date", "LoanID", "CustomerID", "name").agg(F.min("edits").alias("edits"))
    fewest = F.min("edits").over(Window.partitionBy("load_date", "LoanID"))
    found = found.withColumn("fewest", fewest).where("edits = fewest").drop("fewest")
    return orphans.join(found, ["load_date", "LoanID"], "left").select("load_date", "LoanID", "BorrowerID", "CustomerID", "name", "edits")


def unapplied_payment_matches(orphans: DataFrame, loans: DataFrame, records: DataFrame) -> DataFrame:
    """A loan for each payment in ``orphans``: the one whose id differs in case or outer white space only, or whose instalment fits.

    An instalment fits if it equals the payment, and its loan had begun and got no
    payment of its own in that month. ``records`` are all landed payments. Many loans and
    payments can share an amount, so they are never paired: running sums over the
    origination dates count the loans that fit, and sum up hashes of their ids. Of a
    single loan, that sum is its own hash. Only loans with an amount that some payment
    has are looked at.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    day, code = strict_date("PaymentDate"), F.xxhash64("LoanID").cast("decimal(20,0)")
    key = ["LoanID", "PaymentDate", "cents"]
    orphans = orphans.withColumn("cents", money("PaymentAmount"))
    asked = orphans.select(*key).distinct().withColumns({"id": plain("LoanID"), "day": F.when(F.col("cents") > 0, day)})

    by_id = loans.groupBy(plain("LoanID").alias("id")).agg(F.count(F.lit(1)).alias("same_id"), F.min("LoanID").alias("id_loan"))
    terms = loans.select("LoanID", money("EMIAmount").alias("cents"), strict_date("OriginationDate").alias("day"), code.alias("code")).where("cents > 0 AND day IS NOT NULL")
    terms = terms.join(asked.where("day IS NOT NULL").select("cents").distinct(), "cents", "left_semi")
    own = records.where("PaymentAmount > 0").select("LoanID", F.trunc(day, "month").alias("month")).where("month IS NOT NULL").distinct()
    begun = terms.groupBy("cents", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("code").alias("code"))
    busy = terms.join(own, "LoanID").groupBy("cents", "month", "day").agg(F.count(F.lit(1)).alias("busy"), F.sum("code").alias("busy_code"))
    days = asked.where("day IS NOT NULL").select("cents", "day").distinct().select("*", F.trunc("day", "month").alias("month"), F.lit(True).alias("asks"))
    events = days.unionByName(begun, True).unionByName(busy, True).withColumn("_at", F.unix_date("day"))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    free = lambda all_, busy: F.coalesce(F.sum(all_).over(earlier("cents")), F.lit(0)) - F.coalesce(F.sum(busy).over(earlier("cents", "month")), F.lit(0))
    fits = events.withColumns({"fitting": free("n", "busy"), "left": free("code", "busy_code")}).where("asks AND fitting > 0")
    single = terms.select("cents", F.col("code").cast("decimal(38,0)").alias("left"), F.col("LoanID").alias("fitting_loan"))
    fits = fits.select("cents", "day", "fitting", F.when(F.col("fitting") == 1, F.col("left")).cast("decimal(38,0)").alias("left")).join(single, ["cents", "left"], "left")

    found = asked.join(by_id, "id", "left").join(fits.drop("left"), ["cents", "day"], "left").select(
        *[F.col(c).alias(f"_{c}") for c in key],
        F.when(F.col("same_id") > 0, "id").when(F.col("fitting") > 0, "instalment").alias("basis"),
        F.coalesce("same_id", "fitting", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("same_id") == 1, F.col("id_loan")).when(F.col("same_id").isNull(), F.col("fitting_loan")).alias("proposed_loan"),
    )
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    return orphans.join(found, same, "left").select(*REPAYMENT_FIELDS, "basis", "candidates", "proposed_loan")
