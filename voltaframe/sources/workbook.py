"""Landing zonal load-forecast workbook tabs exported as header and cell tables.

Every tab is gated on its header titles, every row is validated and typed
with set-based expressions, and the first row per key wins by workbook
position.  Rejected rows keep a reason so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column titles a tab must carry to be landed.
REQUIRED_TITLES = ["ZONE_NAME", "YEAR", "MONTH", "PEAK_MW", "ENERGY_GWH"]
INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
FORECAST_COLUMNS = ["pk", "publication_year", "zone_name", "year", "month", "peak_mw",
                    "energy_gwh"]
# Order of workbook position: file, then row, then tab as a stable tie-break.
POSITION = ["file_name", "row_number", "sheet_name"]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _number(raw):
    text = _strip(raw)
    blank = raw.isNull() | (text == "")
    ok = blank | text.rlike(DECIMAL_RE)
    return ok, F.when(blank, F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def tab_gate(sheets: DataFrame) -> DataFrame:
    """(file_name, sheet_name, tab_ok): whether a tab's header holds every required title."""
    has_all = F.forall(F.array(*[F.lit(t) for t in REQUIRED_TITLES]),
                       lambda t: F.array_contains(F.col("header"), t))
    # Rows sharing (file_name, sheet_name) are copies, so one per tab is kept.
    return (sheets.select("file_name", "sheet_name", F.coalesce(has_all, F.lit(False))
                          .alias("tab_ok"))
            .dropDuplicates(["file_name", "sheet_name"]))


def validate_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every workbook row with its typed values, key and first failing rule (NULL if accepted)."""
    gated = rows.join(tab_gate(sheets), ["file_name", "sheet_name"], "left")
    year_txt, month_txt = _strip(F.col("year")), _strip(F.col("month"))
    peak_ok, peak = _number(F.col("peak_mw"))
    energy_ok, energy = _number(F.col("energy_gwh"))
    year_v = F.when(year_txt.rlike(INTEGER_RE), year_txt.try_cast("int"))
    month_v = F.when(month_txt.rlike(INTEGER_RE), month_txt.try_cast("int"))
    pub = F.substring("file_name", 1, 4).try_cast("int")
    reason = (F.when(~F.coalesce(F.col("tab_ok"), F.lit(False)), "missing_columns")
              .when(F.col("zone_name").isNull() | F.col("year").isNull()
                    | F.col("month").isNull() | pub.isNull(), "missing_value")
              .when(year_v.isNull(), "bad_year")
              .when(month_v.isNull(), "bad_month")
              .when(~(peak_ok & energy_ok), "bad_number"))
    typed = gated.select(
        "file_name", "sheet_name", "row_number", "zone_name",
        pub.alias("publication_year"), year_v.alias("year"), month_v.alias("month"),
        peak.alias("peak_mw"), energy.alias("energy_gwh"), reason.alias("reason"))
    return typed.withColumn("pk", F.when(
        F.col("reason").isNull(),
        F.concat_ws("-", F.col("publication_year").cast("string"), F.col("zone_name"),
                    F.col("year").cast("string"), F.col("month").cast("string"))))


def first_per_key(accepted: DataFrame) -> DataFrame:
    """First accepted row per pk by workbook position.

    A min over a struct is a partial aggregate, so a key repeated many times
    is combined map-side instead of collected into one window partition.
    """
    first = F.min(F.struct(*POSITION, *FORECAST_COLUMNS[1:]))
    return (accepted.groupBy("pk").agg(first.alias("w"))
            .select("pk", *[F.col(f"w.{c}").alias(c) for c in POSITION + FORECAST_COLUMNS[1:]]))


def ingest_forecasts(rows: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, rejects): the forecast table keyed by pk, and every row not landed with a reason."""
    checked = validate_rows(rows, sheets)
    accepted = checked.filter(F.col("reason").isNull())
    winners = first_per_key(accepted)
    landed = winners.select(*FORECAST_COLUMNS)
    losers = (accepted.join(winners.select(*POSITION), POSITION, "left_anti")
              .select(*POSITION, F.lit("duplicate_key").alias("reason")))
    rejects = (checked.filter(F.col("reason").isNotNull()).select(*POSITION, "reason")
               .unionByName(losers)
               .select("file_name", "sheet_name", "row_number", "reason"))
    return landed, rejects


def append_absent_keys(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose pk is not yet in ``existing`` (insert-or-ignore)."""
    return candidates.join(existing.select("pk"), "pk", "left_anti").select(*FORECAST_COLUMNS)
