"""Client history, segment moves and repeated transaction ids.

A client number's details change over successive exports. The history keeps
one row per period during which the cleaned details stayed the same (a slowly
changing dimension of type 2); segment moves are read from consecutive
periods. All windows are partitioned by client number or transaction id,
whose groups hold a handful of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id
from comptoir.operators.lookups import look_up
from comptoir.plans.cleaning import normalized_clients
from comptoir.schemas import CLIENT_COLUMNS, TRANSACTION_COLUMNS

DETAIL_COLUMNS = CLIENT_COLUMNS[1:]


def client_history(staged_clients: DataFrame) -> DataFrame:
    """One row per client number and period of unchanged cleaned details.

    For one number and arrival time only the row chosen by the cleaning tie
    rule counts. ``valid_to`` is the start of the next period (NULL for the
    current one) and ``est_courant`` marks the current period.
    """
    rows = normalized_clients(staged_clients).where(F.col("client_num").isNotNull())
    tie = Window.partitionBy("client_num", "recu_le").orderBy(
        *[F.col(f"brut.{c}").asc_nulls_last() for c in CLIENT_COLUMNS], F.col("fichier").asc_nulls_last()
    )
    snapshots = rows.withColumn("_t", F.row_number().over(tie)).where(F.col("_t") == 1)
    by_time = Window.partitionBy("client_num").orderBy("recu_le")
    same = F.row_number().over(by_time) > 1
    for c in DETAIL_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_time))
    versions = snapshots.withColumn("_same", same).where(~F.col("_same")).select(
        F.col("client_num").alias("client_id"), *DETAIL_COLUMNS, F.col("recu_le").alias("valid_from")
    )
    nxt = Window.partitionBy("client_id").orderBy("valid_from")
    return versions.select(
        "client_id",
        *DETAIL_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.lead("valid_from").over(nxt).isNull().alias("est_courant"),
    )


def details_in_force(fact: DataFrame, history: DataFrame, clients: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Each fact row with its client's town and segment as they were at the end of the transaction's day.

    A client's few periods travel as one array, so every fact row meets one row and
    the right period is picked from it. Before the first period, the first one counts.
    ``busy`` are the client numbers with very many transactions, if known.
    """
    period = F.struct("valid_from", "ville", "segment")
    periods = history.groupBy("client_id").agg(F.sort_array(F.collect_list(period)).alias("_periods"))
    details = clients.select("client_id", F.col("segment").alias("segment_actuel")).join(periods, "client_id")
    rows = fact.select("transaction_id", "client_id", "date_transaction")
    found = look_up(rows, details, ["client_id"], spread_by=["transaction_id"], how="inner", busy=busy)
    next_day = F.date_add("date_transaction", 1).cast("timestamp_ntz")
    begun = F.filter("_periods", lambda p: p["valid_from"] < next_day)
    chosen = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.element_at("_periods", 1))
    return found.withColumn("_p", chosen).select(
        "transaction_id", "client_id", "date_transaction", "_p.valid_from", "_p.ville", "_p.segment", "segment_actuel"
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Moves between segments across consecutive periods of one client number."""
    by_time = Window.partitionBy("client_id").orderBy("valid_from")
    moves = history.select(
        "client_id",
        F.lag("segment").over(by_time).alias("segment_avant"),
        F.col("segment").alias("segment_apres"),
        F.row_number().over(by_time).alias("_i"),
    ).where((F.col("_i") > 1) & ~F.col("segment_avant").eqNullSafe(F.col("segment_apres")))
    return moves.groupBy("segment_avant", "segment_apres").agg(
        F.count("*").alias("nb_changements"), F.count_distinct("client_id").alias("nb_clients")
    )


def transaction_versions(staged_transactions: DataFrame) -> DataFrame:
    """Transaction ids received more than once, with their number of distinct versions.

    Equal rows are counted together first, so versions are counted in one pass.
    """
    rows = staged_transactions.select(
        parse_id(F.col("transaction_id")).alias("transaction_id"),
        F.struct(*TRANSACTION_COLUMNS).alias("_row"),
        "recu_le",
    ).where(F.col("transaction_id").isNotNull())
    versions = rows.groupBy("transaction_id", "_row").agg(
        F.count("*").alias("_n"), F.min("recu_le").alias("_first"), F.max("recu_le").alias("_last")
    )
    amount = F.struct("_row.montant")
    grouped = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("nb_lignes"),
        F.count("*").alias("nb_versions"),
        F.min("_first").alias("premier_recu_le"),
        F.max("_last").alias("dernier_recu_le"),
        (F.min(amount) != F.max(amount)).alias("montant_modifie"),
    )
    return grouped.where(F.col("nb_lignes") >= 2)
