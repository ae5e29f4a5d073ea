"""Forward-fill short gaps in weekly snapshots so they are not mistaken for withdrawals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK
from rooftally.operators.joins import repartition_for_sort
from rooftally.operators.sieve import sieve
from rooftally.session import materialize_as_table


def fill_snapshot_gaps(
    df: DataFrame, id_col: str, max_missing_weeks: int = 2
) -> DataFrame:
    """Return the input plus a forward-filled row for each week missing between an ID's snapshots.

    Only gaps of a whole number of weeks, up to ``max_missing_weeks``, are filled. Each new row
    copies the row before the gap, with ``restored_from`` set to that row's date and a null
    ``load_date``. Assumes at most one row per ID and date. Gap detection sorts only IDs and dates;
    full rows are shuffled only if they may precede a gap.
    """
    if "restored_from" not in df.columns:
        df = df.withColumn("restored_from", F.lit(None).cast("date"))
    next_date = F.lead("date").over(Window.partitionBy(id_col).orderBy("date"))
    join_keys = [id_col, "date"]
    keys_df = repartition_for_sort(df.select(join_keys), df.count(), id_col)
    intervals = keys_df.withColumn("days", F.datediff(next_date, "date"))
    gaps = intervals.filter(
        F.col("days").isin([DAYS_PER_WEEK * (n + 2) for n in range(max_missing_weeks)])
    )
    gaps = materialize_as_table(gaps)
    candidates, _ = sieve(df, gaps, join_keys)
    day_offset = F.explode(
        F.sequence(F.lit(DAYS_PER_WEEK), F.col("days") - 1, F.lit(DAYS_PER_WEEK))
    )
    fill_exprs = {
        "restored_from": F.col("date"),
        "date": F.date_add("date", "later"),
        "load_date": F.lit(None).cast("date"),
    }
    filled_df = (
        candidates.join(gaps, join_keys)
        .withColumn("later", day_offset)
        .withColumns(fill_exprs)
    )
    return df.unionByName(filled_df.select(df.columns))
