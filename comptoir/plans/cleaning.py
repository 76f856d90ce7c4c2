"""Cleaning: staged text rows into typed, deduplicated clients and transactions.

Both record types go through one *classification* step that keeps every staged
row and gives it a ``motif``: NULL for the row that becomes a clean record,
otherwise the first reason it was set aside. Clean tables, quarantine tables
and data-quality counts are all projections of the classified rows, so the
accounting law "staged rows = clean rows + rejected rows" holds by
construction.

Scale notes: the only shuffles are by client number, by transaction id (both
near-unique keys), by person (surname, first name, birth date) and one
lookup of each transaction's client number. Version groups are tiny and the
person survivor is a partial aggregate. For the client lookup only a transaction's
two numbers travel. In large tables a whole transaction row is shuffled, once and as
one text, only if its id has other rows or one of its clients is refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id, standardize_gender, validate_email
from comptoir.functions.dates import parse_iso_date
from comptoir.functions.money import amount, fee
from comptoir.functions.text import name_case, trim_spaces
from comptoir.operators.lookups import busy_keys, look_up, mark_keys, with_keys
from comptoir.operators.versions import deal_by_key, latest_first_order, latest_versions, rank_known_versions
from comptoir.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CLIENT_COLUMNS,
    DIM_CLIENT_REQUIRED,
    DIM_CLIENT_WIDTHS,
    TRANSACTION_COLUMNS,
    TRANSACTION_REQUIRED_TEXT,
)
from comptoir.sources.warehouse import stored

# Up to so many transaction rows are all shuffled: that is cheap, and spreads their cleaning over more tasks.
SHUFFLED_WHOLE = 1_000_000

# Reasons a staged client row does not become a clean client, in priority order.
CLIENT_REASONS = ("invalid_id", "superseded", "missing_value", "too_long", "duplicate_person")

# Reasons a staged transaction row does not become a fact row, in priority order.
TRANSACTION_REASONS = (
    "invalid_id",
    "superseded",
    "orphan_client",
    "duplicate_client",
    "invalid_date",
    "missing_amount",
    "invalid_value",
    "out_of_calendar",
)

CLEAN_CLIENT_COLUMNS = CLIENT_COLUMNS
CLEAN_TRANSACTION_COLUMNS = TRANSACTION_COLUMNS


def _raw_struct(columns) -> Column:
    return F.struct(*[F.col(c) for c in columns]).alias("brut")


def _raw(column: str) -> Column:
    """A field of the raw staged row ``brut``."""
    return F.col(f"brut.{column}")


def _version_order(columns) -> list[Column]:
    """Latest recu_le first, then the smallest raw row and file name (code point order, NULLs last)."""
    return latest_first_order("recu_le", [f"brut.{c}" for c in columns] + ["fichier"])


# --------------------------------------------------------------------------- clients


def _clean_client_values() -> list[Column]:
    """The nine cleaned client columns (client_id as client_num), computed from the raw row ``brut``."""
    b = _raw
    return [
        name_case(b("nom")).alias("nom"),
        name_case(b("prenom")).alias("prenom"),
        parse_iso_date(b("date_naissance")).alias("date_naissance"),
        standardize_gender(b("genre")).alias("genre"),
        validate_email(b("email")).alias("email"),
        trim_spaces(b("telephone")).alias("telephone"),
        name_case(b("ville")).alias("ville"),
        trim_spaces(b("segment")).alias("segment"),
    ]


def _keyed_clients(staged_clients: DataFrame) -> DataFrame:
    return staged_clients.select(
        _raw_struct(CLIENT_COLUMNS), "fichier", "recu_le", parse_id(F.col("client_id")).alias("client_num")
    )


def normalized_clients(staged_clients: DataFrame) -> DataFrame:
    """Staged client rows with the parsed client number and every column cleaned.

    Columns: brut (the raw row), fichier, recu_le, client_num and the eight
    cleaned columns after client_id.
    """
    return _keyed_clients(staged_clients).select("*", *_clean_client_values())


def client_versions(staged_clients: DataFrame) -> DataFrame:
    """Normalized client rows ranked within their client number (rang_version 1 counts).

    Only the id is parsed before the shuffle by client number; the cleaning
    expressions run after it, spread over the shuffle's partitions.
    """
    texts = [*CLIENT_COLUMNS, "fichier"]
    keyed = staged_clients.select(*texts, "recu_le", parse_id(F.col("client_id")).alias("client_num"))
    known = deal_by_key(keyed.where("client_num IS NOT NULL"), "client_num", texts, ["recu_le"])
    ranked = rank_known_versions(known, "client_num", latest_first_order("recu_le", texts))
    no_id = keyed.where("client_num IS NULL").withColumn("rang_version", F.lit(None).cast("int"))
    rows = ranked.unionByName(no_id).select(_raw_struct(CLIENT_COLUMNS), "fichier", "recu_le", "client_num", "rang_version")
    return rows.select("*", *_clean_client_values())


def classify_clients(staged_clients: DataFrame) -> DataFrame:
    """Every staged client row with its cleaned values, ``motif`` and ``client_id_retenu``.

    ``motif`` is NULL for the surviving row of a clean client. Persons (equal
    cleaned surname, first name and birth date, NULL dates equal) keep the
    smallest client number; the others are ``duplicate_person`` and
    ``client_id_retenu`` names the survivor.
    """
    ranked = client_versions(staged_clients)
    missing = F.lit(False)
    for c in DIM_CLIENT_REQUIRED:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, width in DIM_CLIENT_WIDTHS.items():
        too_long = too_long | F.coalesce(F.length(c) > width, F.lit(False))
    pre = (
        F.when(F.col("client_num").isNull(), "invalid_id")
        .when(F.col("rang_version") > 1, "superseded")
        .when(missing, "missing_value")
        .when(too_long, "too_long")
    )
    flagged = ranked.withColumn("motif", pre)

    candidates = flagged.where(F.col("motif").isNull())
    survivors = candidates.groupBy("nom", "prenom", "date_naissance").agg(
        F.min("client_num").alias("client_id_retenu")
    )
    survivors = survivors.select(
        F.col("nom").alias("_s_nom"),
        F.col("prenom").alias("_s_prenom"),
        F.col("date_naissance").alias("_s_date"),
        "client_id_retenu",
    )
    persons = candidates.join(
        survivors,
        (F.col("nom") == F.col("_s_nom"))
        & (F.col("prenom") == F.col("_s_prenom"))
        & F.col("date_naissance").eqNullSafe(F.col("_s_date")),
        "inner",
    ).drop("_s_nom", "_s_prenom", "_s_date")
    persons = persons.withColumn(
        "motif", F.when(F.col("client_num") != F.col("client_id_retenu"), F.lit("duplicate_person"))
    )
    set_aside = flagged.where(F.col("motif").isNotNull()).withColumn(
        "client_id_retenu", F.lit(None).cast("bigint")
    )
    return persons.unionByName(set_aside)


def clean_clients(classified_clients: DataFrame) -> DataFrame:
    """One row per person: typed, cleaned client columns keyed by client_id."""
    return classified_clients.where(F.col("motif").isNull()).select(
        F.col("client_num").alias("client_id"), *CLIENT_COLUMNS[1:]
    )


def rejected_clients(classified_clients: DataFrame) -> DataFrame:
    """Staged client rows that are not a clean client, with their first reason."""
    return classified_clients.where(F.col("motif").isNotNull()).select(
        F.col("brut.client_id").alias("client_id"), "fichier", "recu_le", "motif"
    )


def duplicate_clients(classified_clients: DataFrame) -> DataFrame:
    """Client numbers merged into a smaller number of the same person."""
    return classified_clients.where(F.col("motif") == "duplicate_person").select(
        F.col("client_num").alias("client_id"), "client_id_retenu"
    )


def client_status(staged_clients: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per client number found in staging, flagged when it is a clean client."""
    staged_numbers = (
        staged_clients.select(parse_id(F.col("client_id")).alias("cid")).where(F.col("cid").isNotNull()).distinct()
    )
    clean_numbers = clean.select(F.col("client_id").alias("cid"), F.lit(True).alias("client_propre"))
    return staged_numbers.join(clean_numbers, "cid", "left").withColumn("client_connu", F.lit(True))


# --------------------------------------------------------------------------- transactions


def _clean_transaction_values() -> list[Column]:
    """Cleaned transaction columns computed from the raw row ``brut``."""
    b = _raw
    return [
        parse_id(b("client_id")).alias("cid"),
        trim_spaces(b("nom_agence")).alias("nom_agence"),
        trim_spaces(b("ville_agence")).alias("ville_agence"),
        trim_spaces(b("region_agence")).alias("region_agence"),
        parse_iso_date(b("date_transaction")).alias("date_transaction"),
        trim_spaces(b("type_transaction")).alias("type_transaction"),
        amount(b("montant")).alias("montant"),
        trim_spaces(b("canal")).alias("canal"),
        trim_spaces(b("statut")).alias("statut"),
        fee(b("frais")).alias("frais"),
        b("montant").isNull().alias("montant_absent"),
    ]


def keyed_transactions(staged_transactions: DataFrame) -> DataFrame:
    """Staged transaction rows as ``brut`` with their parsed id ``tid``; nothing else is cleaned yet."""
    return staged_transactions.select(
        _raw_struct(TRANSACTION_COLUMNS), "fichier", "recu_le", parse_id(F.col("transaction_id")).alias("tid")
    )


def newest_first() -> list[Column]:
    """The order of an id's keyed transaction rows in which the first is the version that counts."""
    return _version_order(TRANSACTION_COLUMNS)


def transaction_versions(staged_transactions: DataFrame, latest_only: bool = False) -> DataFrame:
    """Staged transaction rows that have an id, ranked within it (rang_version 1 counts), then cleaned.

    With ``latest_only`` older versions are dropped.
    Only the id is parsed before the shuffle by transaction id; the cleaning
    expressions run after it, spread over the shuffle's partitions.
    """
    keyed = staged_transactions.withColumn("tid", parse_id(F.col("transaction_id"))).where(F.col("tid").isNotNull())
    texts = [*TRANSACTION_COLUMNS, "fichier"]
    rank = latest_versions if latest_only else rank_known_versions
    ranked = rank(deal_by_key(keyed, "tid", texts, ["recu_le"]), "tid", latest_first_order("recu_le", texts))
    return with_clean_values(ranked.select(_raw_struct(TRANSACTION_COLUMNS), "fichier", "recu_le", "tid", "rang_version"))


def with_clean_values(keyed: DataFrame) -> DataFrame:
    """Keyed transaction rows with every column cleaned."""
    return keyed.select("*", *_clean_transaction_values())


def cleaned_again(classified_rows: DataFrame) -> DataFrame:
    """Classified transactions from their stored raw columns and ``motif``, without another shuffle."""
    raw = _raw_struct(TRANSACTION_COLUMNS)
    return with_clean_values(classified_rows.select(raw, "fichier", "recu_le", parse_id(F.col("transaction_id")).alias("tid"), "motif"))


def classify_transactions(staged_transactions: DataFrame, status: DataFrame, latest_only: bool = False) -> DataFrame:
    """Every staged transaction row with its cleaned values and ``motif``.

    ``motif`` is NULL for the row a fact row comes from and
    ``out_of_calendar`` for a clean transaction dated outside the calendar.
    Only the latest version of an id is checked: when it fails, the
    transaction is absent and older versions stay ``superseded``. With
    ``latest_only`` these and rows without a transaction id are left out, for
    readers of clean or fact rows.
    """
    refused = refused_clients(staged_transactions, status)
    to_compare, single = staged_transactions, None
    if staged_transactions.count() > SHUFFLED_WHOLE:
        refused = stored(refused, "refused-clients")
        to_compare, single = _classify_single_rows(staged_transactions, refused)
    versions = transaction_versions(to_compare, latest_only)
    rows = versions.join(refused.withColumnRenamed("tid", "_tid"), F.col("tid") == F.col("_tid"), "left")
    orphan, duplicate = (F.coalesce(F.array_contains(c, F.col("cid")), F.lit(False)) for c in ("_orphans", "_duplicates"))
    classified = rows.withColumn("motif", _motif(orphan, duplicate)).drop("_tid", "_orphans", "_duplicates")
    if single is not None:
        classified = classified.unionByName(single)
    if latest_only:
        return classified
    no_id = with_clean_values(
        keyed_transactions(staged_transactions).where(F.col("tid").isNull()).withColumn("rang_version", F.lit(None).cast("int"))
    )
    return classified.unionByName(no_id.withColumn("motif", F.lit("invalid_id")))


def _classify_single_rows(staged_transactions: DataFrame, refused: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staged rows to compare with others, and the remaining rows that have an id, classified.

    The latter are the only row of their id, and their client isn't ``refused``.
    Only ids are shuffled to find them.
    """
    keyed = keyed_transactions(staged_transactions).where("tid IS NOT NULL")
    repeated = keyed.groupBy("tid").count().where("count > 1").select("tid")
    ids = stored(repeated.union(refused.select("tid")).distinct(), "ids-to-compare")
    rows = mark_keys(with_clean_values(keyed.withColumn("rang_version", F.lit(1))), "tid", ids, "_compared")
    # The reason names the mark, though it is false here, so that Spark cleans each value once and not again to filter by reason.
    single = rows.where("NOT _compared").withColumn("motif", _motif(F.col("_compared"), F.col("_compared")))
    return rows.where("_compared").select("brut.*", "fichier", "recu_le"), single.drop("_compared")


def rows_for_month(staged_transactions: DataFrame, year: int, month: int) -> DataFrame:
    """The staged rows that decide which transactions a month has: its own, and other versions of the same ids.

    Most ids have all their versions in one month. Those that don't are found from ids
    alone, so the rows of other months needn't be shuffled.
    """
    first = dt.date(year, month, 1)
    after = dt.date(year + month // 12, month % 12 + 1, 1)
    day = parse_iso_date(F.col("date_transaction"))
    inside = F.coalesce((day >= F.lit(first)) & (day < F.lit(after)), F.lit(False))
    keyed = staged_transactions.withColumns({"_tid": parse_id(F.col("transaction_id")), "_inside": inside})
    sides = keyed.groupBy("_tid").agg(F.bool_or("_inside").alias("_some"), F.bool_and("_inside").alias("_all"))
    moved = sides.where("_tid IS NOT NULL AND _some AND NOT _all").select("_tid").checkpoint(eager=True)
    return keyed.where("_inside").unionByName(with_keys(keyed.where("NOT _inside"), moved)).select(staged_transactions.columns)


def refused_clients(staged_transactions: DataFrame, status: DataFrame) -> DataFrame:
    """Per transaction id ``tid``, the client numbers of its rows that are unknown (``_orphans``) or not a clean client (``_duplicates``).

    Ids whose rows all name clean clients are left out.
    """
    numbers = staged_transactions.select(
        parse_id(F.col("transaction_id")).alias("tid"), parse_id(F.col("client_id")).alias("cid")
    ).where(F.col("tid").isNotNull() & F.col("cid").isNotNull())
    refused = numbers.join(status, "cid", "left").where(F.col("client_propre").isNull())
    known = F.col("client_connu").isNotNull()
    return refused.groupBy("tid").agg(
        F.collect_set(F.when(~known, F.col("cid"))).alias("_orphans"),
        F.collect_set(F.when(known, F.col("cid"))).alias("_duplicates"),
    )


def busy_clients(staged_transactions: DataFrame, name: str = "_client") -> DataFrame:
    """The client numbers that hold a large share of all staged transactions."""
    return busy_keys(staged_transactions.select(parse_id(F.col("client_id")).alias(name)), [name])


def with_reasons(ranked: DataFrame, status: DataFrame, busy: DataFrame) -> DataFrame:
    """Ranked and cleaned transaction rows with the ``motif`` that keeps them out of the fact, if any."""
    asked = ranked.withColumn("_client", F.when(F.col("rang_version") == 1, F.col("cid")))
    known = status.withColumnRenamed("cid", "_client")
    rows = look_up(asked, known, ["_client"], spread_by=["brut", "fichier", "recu_le"], busy=busy).drop("_client")

    motif = _motif(F.col("client_connu").isNull(), F.col("client_propre").isNull())
    return rows.withColumn("motif", motif).drop("client_propre", "client_connu")


def _motif(orphan: Column, duplicate: Column) -> Column:
    """The first reason that keeps a ranked and cleaned transaction row out of the fact, if any."""
    text_missing = F.lit(False)
    for c in TRANSACTION_REQUIRED_TEXT:
        text_missing = text_missing | F.col(c).isNull()
    d = F.col("date_transaction")
    return (
        F.when(F.col("tid").isNull() | F.col("cid").isNull(), "invalid_id")
        .when(F.col("rang_version") > 1, "superseded")
        .when(orphan, "orphan_client")
        .when(duplicate, "duplicate_client")
        .when(d.isNull(), "invalid_date")
        .when(F.col("montant_absent"), "missing_amount")
        .when(F.col("montant").isNull() | F.col("frais").isNull() | text_missing, "invalid_value")
        .when((d < F.lit(CALENDAR_START)) | (d > F.lit(CALENDAR_END)), "out_of_calendar")
    )


def clean_transactions(classified_transactions: DataFrame) -> DataFrame:
    """Typed, cleaned transactions with a clean client, a valid date and usable money."""
    kept = F.col("motif").isNull() | (F.col("motif") == "out_of_calendar")
    return classified_transactions.where(kept).select(
        F.col("tid").alias("transaction_id"),
        F.col("cid").alias("client_id"),
        *TRANSACTION_COLUMNS[2:],
    )


def to_store(classified_transactions: DataFrame) -> DataFrame:
    """Classified transactions without what staging holds already.

    Of the raw row, its file and its arrival only a rejected row keeps what its reject is
    listed by: the raw id, the file and the arrival. Rows that give a fact row keep their cleaned values.
    """
    rejected = F.col("motif").isNotNull()
    return classified_transactions.withColumns(
        {
            "brut": F.struct(F.when(rejected, F.col("brut.transaction_id")).alias("transaction_id")),
            "fichier": F.when(rejected, F.col("fichier")),
            "recu_le": F.when(rejected, F.col("recu_le")),
        }
    )


def rejected_transactions(classified_transactions: DataFrame) -> DataFrame:
    """Staged transaction rows that give no fact row, with their first reason."""
    return classified_transactions.where(F.col("motif").isNotNull()).select(
        F.col("brut.transaction_id").alias("transaction_id"), "fichier", "recu_le", "motif"
    )


def orphan_free_transactions(staged_transactions: DataFrame, clean: DataFrame) -> DataFrame:
    """Staged transaction rows (repeats kept) whose ids parse and whose client is a clean client."""
    ids = staged_transactions.select(
        parse_id(F.col("transaction_id")).alias("transaction_id"),
        parse_id(F.col("client_id")).alias("client_id"),
        "fichier",
        "recu_le",
    ).where(F.col("transaction_id").isNotNull() & F.col("client_id").isNotNull())
    return look_up(ids, clean.select("client_id"), ["client_id"], spread_by=["transaction_id"], how="left_semi").select(
        "transaction_id", "client_id", "fichier", "recu_le"
    )
