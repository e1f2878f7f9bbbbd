"""Silver layer: the typed, enriched, wide general ledger.

``entries_enriched`` types the journal entries and attaches batch and memo
text; ``allocations_enriched`` signs the allocations and attaches cost-center
and account attributes; ``silver_ledger`` joins them one entry to many
allocations and adds six dense surrogate keys.

Scale notes
-----------
* Every key map is computed from a narrow projection (two to four columns),
  never from the wide ledger, and pinned once (see ``razao.operators.keys``).
* Wide rows are shuffled once, by entry. The batch's text and key, the entry key
  and the allocations are joined on that same distribution.
* Allocations are shuffled as they are landed. Cost-center and account texts and
  the remaining keys are attached to the joined rows, where they stay.
* Texts of masters are upper-cased before they are joined, once for each master
  row instead of once for each ledger row.
* Masters and key maps of up to ``SMALL_TABLE_ROWS`` rows are broadcast whatever
  Spark's size threshold is, since a shuffle join would move every ledger row
  once for each of them. Larger ones are left to Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.functions.columns import (
    cast_integer_key,
    cast_numeric_key,
    debit_credit_label,
    flag_to_boolean,
    minutes_to_time,
    same_branch_flag,
    signed_amount,
    to_date,
    upper_text,
)
from razao.operators.keys import attach_key, broadcast_small, join_null_safe, key_map, key_maps

ENTRY_COLUMNS = [
    "CODEMP", "CODFIL", "NUMLCT", "DATLCT", "DATENT", "HORENT", "TIPLCT", "ORILCT", "DESLOT", "SITLOT",
    "CODHPD", "DESHPD", "CPLLCT", "NUMLOT", "TEMRAT", "TEMAUX", "DOCLCT", "CGCCPF", "SITLCT", "CODUSU",
    "OBSCPL", "NUMFTC", "CGCCRE", "INDLCT", "ECDLCT", "CTADEB", "CTACRE", "VLRLCT", "DATEXT", "IDEGED",
]

ALLOCATION_COLUMNS = [
    "CODEMP", "NUMLCT", "CODCCU", "DESCCU", "ABRCCU", "TIPCCU", "MSKCCU", "CCUPAI", "GRUCCU", "NIVCCU",
    "POSCCU", "ANASIN", "CTARED", "DESCTA", "ABRCTA", "CLACTA", "DATLCT", "FILRAT", "PERRAT", "VLRRAT",
    "SITRAT", "DEBCRE", "CTAFIN", "NUMFTC",
]

# Allocation columns carried into the ledger, after the entry columns.
LEDGER_ALLOCATION_COLUMNS = [
    "CODCCU", "DESCCU", "ABRCCU", "TIPCCU", "MSKCCU", "CCUPAI", "GRUCCU", "NIVCCU", "POSCCU", "ANASIN",
    "CTARED", "DESCTA", "ABRCTA", "CLACTA", "FILRAT", "PERRAT", "VLRRAT", "SITRAT", "DEBCRE", "CTAFIN",
]

KEY_COLUMNS = ["SK_LCT", "SK_CCU", "SK_CTA", "SK_RAT", "SK_FIL", "SK_LOT"]

LEDGER_COLUMNS = KEY_COLUMNS + ENTRY_COLUMNS + LEDGER_ALLOCATION_COLUMNS + ["SMEFIL"]

# Natural tuples behind each surrogate key, in rank order.
ENTRY_KEY = ["CODEMP", "CODFIL", "NUMLCT", "DATLCT"]
BRANCH_KEY = ["CODEMP", "CODFIL"]
BATCH_KEY = ["NUMLOT", "DESLOT", "SITLOT"]
COST_CENTER_KEY = ["CODEMP", "CODCCU"]
ACCOUNT_KEY = ["CODEMP", "CTARED"]
ALLOCATION_KEY = ["FILRAT", "SITRAT", "TEMRAT"]


def _batch_text(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Entries left-joined to batches on (CODEMP, NUMLOT), DESLOT in upper case; repeated batch rows multiply."""
    lot = batches.select("CODEMP", "NUMLOT", upper_text("DESLOT").alias("DESLOT"), "SITLOT")
    return entries.join(lot, ["CODEMP", "NUMLOT"], "left")


def _same(a: str, b: str) -> Column:
    """Equal or both NULL, as a condition on the pairs that a join's other columns match.

    Written as a CASE so that Spark doesn't turn it into another hash key.
    """
    return F.when(F.col(a).isNull(), F.col(b).isNull()).otherwise(F.col(a) == F.col(b))


def _keyed_batch_text(entries: DataFrame, batches: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Like ``_batch_text``, with SK_LOT, which is looked up once for each batch in use.

    Only the entries' keys are brought to their batch and back, never their other columns.
    """
    used = _batch_text(entries.select("CODEMP", "NUMLOT").distinct(), batches)
    keyed = attach_key(used, batch_keys, BATCH_KEY)
    # An entry stored twice must find its batch once.
    links = join_null_safe(entries.select("CODEMP", "NUMLCT", "NUMLOT").distinct(), keyed, ["CODEMP", "NUMLOT"])
    links = links.withColumnsRenamed({"CODEMP": "_b_emp", "NUMLCT": "_b_num", "NUMLOT": "_b_lot"})
    cond = (F.col("CODEMP") == F.col("_b_emp")) & (F.col("NUMLCT") == F.col("_b_num")) & _same("NUMLOT", "_b_lot")
    return entries.join(links, cond, "inner").drop("_b_emp", "_b_num", "_b_lot")


def entries_enriched(
    entries: DataFrame, batches: DataFrame, memos: DataFrame, batch_keys: DataFrame | None = None
) -> DataFrame:
    """Typed journal entries with batch and standard-memo text (30 columns).

    One row per entry row and matching batch/memo row; NULL keys never match.
    Dates lose their time, HORENT becomes 'HH:MM:SS', TEMRAT/TEMAUX become
    nullable booleans and the texts are upper-cased. With ``batch_keys``, SK_LOT follows.
    """
    hpd = memos.select("CODHPD", upper_text("DESHPD").alias("DESHPD"))
    with_batch = _batch_text(entries, batches) if batch_keys is None else _keyed_batch_text(entries, batches, batch_keys)
    joined = with_batch.join(broadcast_small(hpd), "CODHPD", "left")
    return joined.select(
        "CODEMP", "CODFIL", "NUMLCT",
        to_date("DATLCT").alias("DATLCT"),
        to_date("DATENT").alias("DATENT"),
        minutes_to_time("HORENT").alias("HORENT"),
        "TIPLCT", "ORILCT",
        "DESLOT", "SITLOT", "CODHPD", "DESHPD",
        upper_text("CPLLCT").alias("CPLLCT"),
        "NUMLOT",
        flag_to_boolean("TEMRAT").alias("TEMRAT"),
        flag_to_boolean("TEMAUX").alias("TEMAUX"),
        "DOCLCT", "CGCCPF", "SITLCT", "CODUSU", "OBSCPL", "NUMFTC", "CGCCRE", "INDLCT", "ECDLCT",
        "CTADEB", "CTACRE", "VLRLCT",
        to_date("DATEXT").alias("DATEXT"),
        "IDEGED",
        *([] if batch_keys is None else ["SK_LOT"]),
    )


def allocations_enriched(
    allocations: DataFrame, cost_centers: DataFrame, accounts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Signed allocations with cost-center and account attributes (24 columns).

    Cost centers match on the raw code text (case, spaces and leading zeros
    matter); accounts match on company and code both read as numbers. Several
    matches multiply the row. The code columns are then typed: CODCCU to
    integer, CTARED to ``decimal(38,0)``. Columns named in ``keep`` follow unchanged.
    """
    ccu = cost_centers.select(
        F.col("CODEMP").alias("_ccu_emp"), F.col("CODCCU").alias("_ccu_code"),
        upper_text("DESCCU").alias("DESCCU"), upper_text("ABRCCU").alias("ABRCCU"),
        "TIPCCU", "MSKCCU", "CCUPAI", "GRUCCU", "NIVCCU", "POSCCU", "ANASIN",
    )
    pla = accounts.select(
        cast_integer_key("CODEMP").alias("_pla_emp"),
        cast_numeric_key("CTARED").alias("_pla_code"),
        upper_text("DESCTA").alias("DESCTA"), upper_text("ABRCTA").alias("ABRCTA"), "CLACTA",
    )
    a = allocations
    joined = (
        a.join(broadcast_small(ccu), (a["CODEMP"] == F.col("_ccu_emp")) & (a["CODCCU"] == F.col("_ccu_code")), "left")
        .join(
            broadcast_small(pla),
            (a["CODEMP"].cast("int") == F.col("_pla_emp")) & (cast_numeric_key(a["CTARED"]) == F.col("_pla_code")),
            "left",
        )
    )
    return joined.select(
        a["CODEMP"].cast("int").alias("CODEMP"),
        a["NUMLCT"],
        cast_integer_key(a["CODCCU"]).alias("CODCCU"),
        "DESCCU", "ABRCCU", "TIPCCU", "MSKCCU", "CCUPAI", "GRUCCU", "NIVCCU", "POSCCU", "ANASIN",
        cast_numeric_key(a["CTARED"]).alias("CTARED"),
        "DESCTA", "ABRCTA", "CLACTA",
        to_date(a["DATLCT"]).alias("DATLCT"),
        a["FILRAT"], a["PERRAT"],
        signed_amount(a["DEBCRE"], a["VLRRAT"]).alias("VLRRAT"),
        a["SITRAT"],
        debit_credit_label(a["DEBCRE"]).alias("DEBCRE"),
        a["CTAFIN"], a["NUMFTC"],
        *[a[c] for c in keep],
    )


@dataclass
class LedgerKeys:
    """The six key maps of one ledger build, each one row per natural tuple."""

    entry: DataFrame  # CODEMP, CODFIL, NUMLCT, DATLCT, SK_LCT
    cost_center: DataFrame  # CODEMP, CODCCU, SK_CCU
    account: DataFrame  # CODEMP, CTARED, SK_CTA
    allocation: DataFrame  # FILRAT, SITRAT, TEMRAT, SK_RAT
    branch: DataFrame  # CODEMP, CODFIL, SK_FIL
    batch: DataFrame  # NUMLOT, DESLOT, SITLOT, SK_LOT


def entry_key_map(entries: DataFrame) -> DataFrame:
    """SK_LCT over distinct (CODEMP, CODFIL, NUMLCT, DATLCT as date) of the entries."""
    return key_map(entries.select("CODEMP", "CODFIL", "NUMLCT", to_date("DATLCT").alias("DATLCT")), ENTRY_KEY, "SK_LCT")


def branch_key_map(entries: DataFrame) -> DataFrame:
    """SK_FIL over distinct (CODEMP, CODFIL) of the entries, NULL branch included."""
    return key_map(entries.select(*BRANCH_KEY), BRANCH_KEY, "SK_FIL")


def batch_key_map(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """SK_LOT over distinct (NUMLOT, upper DESLOT, SITLOT) of entries joined to batches.

    Only the distinct (CODEMP, NUMLOT) pairs of the entries are joined, so the
    join is as small as the batch table. Company is not part of the key.
    """
    used = entries.select("CODEMP", "NUMLOT").distinct()
    return key_map(_batch_text(used, batches), BATCH_KEY, "SK_LOT")


def allocation_tuples(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """(CODEMP, CODCCU, CTARED, FILRAT, SITRAT, TEMRAT) of the ledger rows, repeats included.

    Allocations with an entry contribute their typed codes with the entry's
    flag; entries without allocations contribute NULL codes. Only these narrow
    columns are shuffled, once.
    """
    alloc = allocations.select(
        "CODEMP", "NUMLCT",
        cast_integer_key("CODCCU").alias("CODCCU"),
        cast_numeric_key("CTARED").alias("CTARED"),
        "FILRAT", "SITRAT",
    )
    flags = entries.select("CODEMP", "NUMLCT", flag_to_boolean("TEMRAT").alias("TEMRAT"))
    return flags.join(alloc, ["CODEMP", "NUMLCT"], "left").drop("NUMLCT")


def cost_center_key_map(tuples: DataFrame) -> DataFrame:
    return key_map(tuples.select(*COST_CENTER_KEY), COST_CENTER_KEY, "SK_CCU")


def account_key_map(tuples: DataFrame) -> DataFrame:
    return key_map(tuples.select(*ACCOUNT_KEY), ACCOUNT_KEY, "SK_CTA")


def allocation_key_map(tuples: DataFrame) -> DataFrame:
    return key_map(tuples.select(*ALLOCATION_KEY), ALLOCATION_KEY, "SK_RAT")


def ledger_keys(entries: DataFrame, allocations: DataFrame, batches: DataFrame) -> LedgerKeys:
    """All six key maps from the raw entries, allocations and batches, in one pass."""
    tuples = allocation_tuples(entries, allocations)
    used_batches = _batch_text(entries.select("CODEMP", "NUMLOT").distinct(), batches)
    entry_tuples = entries.select("CODEMP", "CODFIL", "NUMLCT", to_date("DATLCT").alias("DATLCT"))
    maps = key_maps(
        {
            "SK_LCT": (entry_tuples, ENTRY_KEY),
            "SK_CCU": (tuples, COST_CENTER_KEY),
            "SK_CTA": (tuples, ACCOUNT_KEY),
            "SK_RAT": (tuples, ALLOCATION_KEY),
            "SK_FIL": (entry_tuples, BRANCH_KEY),
            "SK_LOT": (used_batches, BATCH_KEY),
        }
    )
    return LedgerKeys(
        entry=maps["SK_LCT"],
        cost_center=maps["SK_CCU"],
        account=maps["SK_CTA"],
        allocation=maps["SK_RAT"],
        branch=maps["SK_FIL"],
        batch=maps["SK_LOT"],
    )


def attach_entry_key(entries: DataFrame, entry_keys: DataFrame) -> DataFrame:
    """Add SK_LCT, joining on the entry key (CODEMP, NUMLCT) and checking the rest of the tuple.

    CODEMP and NUMLCT are always filled, so they serve as plain equi-join keys
    CODFIL and DATLCT are compared NULL-safely as a condition on each matched pair.
    """
    k = entry_keys.select(
        F.col("CODEMP").alias("_k_emp"), F.col("NUMLCT").alias("_k_num"),
        F.col("CODFIL").alias("_k_fil"), F.col("DATLCT").alias("_k_dat"), "SK_LCT",
    )

    cond = (
        (F.col("CODEMP") == F.col("_k_emp")) & (F.col("NUMLCT") == F.col("_k_num"))
        & _same("CODFIL", "_k_fil") & _same("DATLCT", "_k_dat")
    )
    return entries.join(k, cond, "inner").drop("_k_emp", "_k_num", "_k_fil", "_k_dat")


def silver_ledger(
    entries: DataFrame,
    allocations: DataFrame,
    batches: DataFrame,
    memos: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
    keys: LedgerKeys | None = None,
) -> DataFrame:
    """The wide general ledger (57 columns): one row per entry and allocation.

    An entry without allocations gives one row with NULL allocation columns;
    allocations without an entry are dropped; nothing is filtered or
    deduplicated. DATLCT and NUMFTC come from the entry. The entry row key
    (CODEMP, NUMLCT) is the ERP's primary key and is never NULL in the
    extracts; the joins on it are plain equi-joins.
    """
    keys = keys or ledger_keys(entries, allocations, batches)
    e = entries_enriched(entries, batches, memos, keys.batch)
    e = attach_entry_key(e, keys.entry)
    a = allocations.select("CODEMP", "NUMLCT", "CODCCU", "CTARED", "FILRAT", "PERRAT", "VLRRAT", "SITRAT", "DEBCRE", "CTAFIN")
    rows = e.join(a, ["CODEMP", "NUMLCT"], "left")
    ledger = allocations_enriched(rows, cost_centers, accounts, [c for c in e.columns if c not in ALLOCATION_COLUMNS])
    for key, columns in (
        (keys.branch, BRANCH_KEY), (keys.cost_center, COST_CENTER_KEY), (keys.account, ACCOUNT_KEY), (keys.allocation, ALLOCATION_KEY),
    ):
        ledger = attach_key(ledger, broadcast_small(key), columns)
    ledger = ledger.withColumn("SMEFIL", same_branch_flag("CODFIL", "FILRAT"))
    return ledger.select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that number the keys of a stored ledger, the view "lancamentos", anew
# with plain global rankings. Those of the star and its reports build on them.


def _ranked(name: str, key: str, columns: Sequence[str]) -> str:
    """Number the distinct tuples of ``columns`` among the joined rows."""
    order = ", ".join(f"{c} NULLS LAST" for c in columns)
    return f"{name} AS (SELECT *, row_number() OVER (ORDER BY {order}) AS {key} FROM (SELECT DISTINCT {', '.join(columns)} FROM posted_rows))"


_RANKS = {
    "SK_LCT": ENTRY_KEY, "SK_CCU": COST_CENTER_KEY, "SK_CTA": ACCOUNT_KEY,
    "SK_RAT": ALLOCATION_KEY, "SK_FIL": BRANCH_KEY, "SK_LOT": BATCH_KEY,
}

# Keys are numbered in a table of their own each and joined back to the rows.
SILVER_LEDGER_CTE = (
    f"""
posted_rows AS (SELECT * EXCLUDE ({", ".join(_RANKS)}) FROM lancamentos),
"""
    + ",\n".join(_ranked(f"by_{key.lower()}", key, columns) for key, columns in _RANKS.items())
    + ",\nsilver AS (\n  SELECT "
    + ", ".join([*_RANKS, "p.*"])
    + "\n  FROM posted_rows p\n"
    + "\n".join(
        f"  JOIN by_{key.lower()} ON " + " AND ".join(f"p.{c} IS NOT DISTINCT FROM by_{key.lower()}.{c}" for c in columns)
        for key, columns in _RANKS.items()
    )
    + "\n)"
)

SILVER_LEDGER_SQL = "WITH" + SILVER_LEDGER_CTE + "\nSELECT * FROM silver"

SK_ENTRY_SQL = """
SELECT CODEMP, CODFIL, NUMLCT, DATLCT,
  DENSE_RANK() OVER (ORDER BY CODEMP NULLS LAST, CODFIL NULLS LAST, NUMLCT NULLS LAST, DATLCT NULLS LAST) AS SK_LCT
FROM (SELECT DISTINCT CODEMP, CODFIL, NUMLCT, CAST(DATLCT AS DATE) AS DATLCT FROM e640lct)"""

SK_BRANCH_SQL = """
SELECT CODEMP, CODFIL, DENSE_RANK() OVER (ORDER BY CODEMP NULLS LAST, CODFIL NULLS LAST) AS SK_FIL
FROM (SELECT DISTINCT CODEMP, CODFIL FROM e640lct)"""

SK_BATCH_SQL = "WITH" + SILVER_LEDGER_CTE + "\nSELECT DISTINCT NUMLOT, DESLOT, SITLOT, SK_LOT FROM silver"
SK_COST_CENTER_SQL = "WITH" + SILVER_LEDGER_CTE + "\nSELECT DISTINCT CODEMP, CODCCU, SK_CCU FROM silver"
SK_ACCOUNT_SQL = "WITH" + SILVER_LEDGER_CTE + "\nSELECT DISTINCT CODEMP, CTARED, SK_CTA FROM silver"
SK_ALLOCATION_SQL = "WITH" + SILVER_LEDGER_CTE + "\nSELECT DISTINCT FILRAT, SITRAT, TEMRAT, SK_RAT FROM silver"
