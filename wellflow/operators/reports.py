"""Parsing report-style CSV files held one per row as whole text.

A report has quoted preamble lines with labels (``"Well Type: Oil"``), a
heading row, detail rows and a ``Total`` row. A label counts only when it
starts at a line's second character; its value runs to the line's last
``"``, trimmed. Scanning the preamble stops at the report kind's closing
label; a file without it yields no rows.

Everything happens inside the row that holds a file: the text is split into
lines, preamble values are found with array functions, and detail lines are
exploded and parsed with ``from_csv``. No shuffle is needed to attach a
file's preamble to its rows, and files are spread over tasks like any other
rows; a single report must fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellflow.functions import report_number

N_FIELDS = 23
FIELD_SCHEMA = ", ".join(f"f{i} string" for i in range(N_FIELDS))
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


@dataclass(frozen=True)
class ReportKind:
    """Naming and layout rules of one kind of report."""
    name: str
    labels: tuple[str, ...]
    closing: str
    heading: str

    @property
    def file_pattern(self) -> str:
        return rf"^{self.name}.*\.csv$"


# Report kinds: base-name prefix, preamble labels, closing label and heading word.
PRODUCTION = ReportKind("production", ("Initial View:", "Well Type:", "District:"), "Date Range:", "Lease Name")
LEASE = ReportKind("lease", ("Lease Name:", "Well Type:"), "District:", "Date")
DISPOSITION = ReportKind("disposition", ("Lease Name:", "Well Type:"), "District:", "Date")
KINDS = (PRODUCTION, LEASE, DISPOSITION)


def base_name(c: Column) -> Column:
    """The file name after the last ``/`` of a path."""
    return F.regexp_extract(c, r"([^/]*)$", 1)


def latest_versions(report_files: DataFrame) -> DataFrame:
    """The latest delivery (greatest ``loaded_at``) of each report path.

    Only (path, load time) pairs are shuffled to find each path's latest
    delivery; the file texts stay where they were read and are kept by a
    semi-join, which adaptive execution broadcasts when the key list is small.
    A path has one delivery per load time.
    """
    latest = report_files.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return (report_files.join(latest, ["source_file", "loaded_at"], "left_semi")
            .select("source_file", "loaded_at", "body"))


def of_kind(files: DataFrame, kind: ReportKind) -> DataFrame:
    """The files whose base name marks them as reports of ``kind``."""
    return files.where(base_name(F.col("source_file")).rlike(kind.file_pattern))


def _lines(body: Column) -> Column:
    return F.split(body, r"\r?\n")


def _has_label(line: Column, label: str) -> Column:
    return F.substring(line, 2, len(label)) == F.lit(label)


def _label_test(label: str):
    def test(line: Column) -> Column:
        return _has_label(line, label)
    return test


def _label_value(line: Column, label: str) -> Column:
    rest = F.substring(line, len(label) + 2, 1 << 30)
    cut = F.when(rest.contains('"'), F.regexp_extract(rest, r'^(.*)"[^"]*$', 1)).otherwise(rest)
    return F.trim(cut)


def _first_field(line: Column) -> Column:
    return F.trim(F.coalesce(F.from_csv(line, "f0 string", CSV_OPTIONS)["f0"], F.lit("")))


def _multi_field(line: Column) -> Column:
    """True when a line has more than one field: a comma outside quotes."""
    return F.regexp_replace(line, r'"[^"]*"', "").contains(",")


def _is_detail(line: Column, kind: ReportKind) -> Column:
    return _multi_field(line) & ~_first_field(line).isin("", kind.heading, "Total")


def with_preamble(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Adds ``lines``, ``closing_at`` (0-based line of the closing label, or null)
    and one column per preamble label holding its value ('' when absent)."""
    lines = _lines(F.col("body"))
    closing_at = F.array_min(F.transform(lines, lambda l, i: F.when(_has_label(l, kind.closing), i)))
    out = files.withColumn("lines", lines).withColumn("closing_at", closing_at)
    pre = F.slice(F.col("lines"), 1, F.col("closing_at") + 1)
    for label in kind.labels + (kind.closing,):
        hit = F.try_element_at(F.filter(pre, _label_test(label)), F.lit(-1))
        out = out.withColumn(label, F.coalesce(_label_value(hit, label), F.lit("")))
    return out


def detail_rows(files: DataFrame, kind: ReportKind) -> DataFrame:
    """One row per kept detail line of files that closed their preamble.

    Carries the file columns, the preamble values and fields ``f0``..``f22``
    (missing fields are null).
    """
    pre = with_preamble(files, kind).where(F.col("closing_at").isNotNull())
    keep = [c for c in pre.columns if c not in ("body", "lines")]
    exploded = pre.select(*keep, F.posexplode("lines").alias("line_no", "line"))
    # Each line is parsed once; the detail test reads the parsed first field.
    parsed = (exploded.where(_multi_field(F.col("line")))
              .withColumn("_f", F.from_csv(F.col("line"), FIELD_SCHEMA, CSV_OPTIONS))
              .where(~F.trim(F.coalesce(F.col("_f")["f0"], F.lit(""))).isin("", kind.heading, "Total")))
    return parsed.select(*keep, "line_no", *[F.col("_f")[f"f{i}"].alias(f"f{i}") for i in range(N_FIELDS)])


def audit(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Per file: closing-label status, kept detail lines and whether a Total row exists."""
    pre = with_preamble(files, kind)
    details = F.size(F.filter(F.col("lines"), lambda l: _is_detail(l, kind)))
    has_total = F.exists(F.col("lines"), lambda l: _first_field(l) == "Total")
    rows = F.when(F.col("closing_at").isNull(), F.lit(0)).otherwise(details).cast("long")
    status = (F.when(F.col("closing_at").isNull(), "no_closing_label")
              .when(rows == 0, "no_rows").otherwise("ok"))
    return pre.select("source_file", F.lit(kind.name).alias("kind"), status.alias("status"),
                      rows.alias("detail_rows"), has_total.alias("has_total"))


def delivery_rows(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Detail lines kept from each delivery, by district: ``loaded_at``, ``district`` and ``rows``.

    A production report names the district on each line, the other kinds once
    for the whole report. A missing district is '', and a report without any
    line counts once, with no rows.
    """
    kept = F.when(F.col("closing_at").isNotNull(), F.filter("lines", lambda line: _is_detail(line, kind)))
    pre = with_preamble(files, kind).select("source_file", "loaded_at", F.col("District:").alias("district"), kept.alias("kept"))
    if kind is not PRODUCTION:
        return pre.select("loaded_at", "district", F.coalesce(F.size("kept"), F.lit(0)).alias("rows"))
    own = F.trim(F.coalesce(F.from_csv("line", FIELD_SCHEMA, CSV_OPTIONS)["f2"], F.lit("")))
    return (pre.select("source_file", "loaded_at", F.explode_outer("kept").alias("line"))
            .groupBy("source_file", "loaded_at", own.alias("district")).agg(F.count("line").alias("rows"))
            .select("loaded_at", "district", "rows"))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _num(c: str, drop_commas: bool = True) -> Column:
    return report_number(F.col(c), drop_commas)


PRODUCTION_COLUMNS = ["InitView", "WellType", "Date", "LeaseName", "LeaseNo", "District", "WellNo",
                      "Oil", "Cashinghead", "GWGas", "Condensate"]
LEASE_COLUMNS = ["Date", "MCFProduction", "MCFDis", "BBLProduction", "BBLDis", "OperName", "OperNo",
                 "FieldName", "FieldNo", "LeaseNo", "LeaseName", "WellType", "District"]
OIL_DISPOSITION_COLUMNS = (["LeaseNo", "LeaseName", "WellType", "District", "Date", "Production"]
                           + [f"OilDis{i}" for i in range(10)] + ["OilDisNc", "GasProduction"]
                           + [f"GasDis{i}" for i in range(1, 9)] + ["GasDisNc"])
GAS_DISPOSITION_COLUMNS = (["LeaseNo", "LeaseName", "WellType", "District", "Date", "Production"]
                           + [f"GasDis{i}" for i in range(1, 10)] + ["GasDisNc", "OilProduction"]
                           + [f"OilDis{i}" for i in range(9)] + ["OilDisNc"])


def production_rows(files: DataFrame) -> DataFrame:
    """Production report lines, dated with the start of the report's date range."""
    d = detail_rows(of_kind(files, PRODUCTION), PRODUCTION)
    return d.select(
        "source_file", "loaded_at",
        F.col("Initial View:").alias("InitView"), F.col("Well Type:").alias("WellType"),
        F.trim(F.substring_index(F.col("Date Range:"), "-", 1)).alias("Date"),
        _text("f0").alias("LeaseName"), F.trim(_text("f1")).alias("LeaseNo"),
        F.trim(_text("f2")).alias("District"), _text("f3").alias("WellNo"),
        _num("f4").alias("Oil"), _num("f5").alias("Cashinghead"), _num("f6").alias("GWGas"),
        _num("f7").alias("Condensate"))


def _lease_preamble() -> list[Column]:
    v = F.col("Lease Name:")
    return [F.when(v.contains(", Lease No.:"), F.trim(F.substring_index(v, ", Lease No.:", -1)))
            .otherwise(F.lit("")).alias("LeaseNo"),
            F.trim(F.substring_index(v, ", Lease No.:", 1)).alias("LeaseName"),
            F.col("Well Type:").alias("WellType"), F.col("District:").alias("District")]


def lease_rows(files: DataFrame) -> DataFrame:
    """Lease report lines: one row per lease-month."""
    d = detail_rows(of_kind(files, LEASE), LEASE).select("*", *_lease_preamble())
    oil, gas = F.col("WellType") == "Oil", F.col("WellType") == "Gas"
    zero = F.lit(0).cast("long")

    def pick(oil_field, gas_field):
        return F.when(oil, _num(oil_field)).when(gas, _num(gas_field)).otherwise(zero)
    return d.select(
        "source_file", "loaded_at",
        F.trim(_text("f0")).alias("Date"),
        pick("f3", "f1").alias("MCFProduction"), pick("f4", "f2").alias("MCFDis"),
        pick("f1", "f3").alias("BBLProduction"), pick("f2", "f4").alias("BBLDis"),
        _text("f5").alias("OperName"), _num("f6", drop_commas=False).alias("OperNo"),
        F.translate(_text("f7"), '"', "").alias("FieldName"), _num("f8").alias("FieldNo"),
        "LeaseNo", "LeaseName", "WellType", "District")


def disposition_rows(files: DataFrame, well_type: str) -> DataFrame:
    """Disposition report lines of ``Oil`` or ``Gas`` leases in that type's layout."""
    d = (detail_rows(of_kind(files, DISPOSITION), DISPOSITION).select("*", *_lease_preamble())
         .where(F.col("WellType") == well_type))
    cols = OIL_DISPOSITION_COLUMNS if well_type == "Oil" else GAS_DISPOSITION_COLUMNS
    nums = [_num(f"f{i + 1}").alias(name) for i, name in enumerate(cols[5:])]
    return d.select("source_file", "loaded_at", "LeaseNo", "LeaseName", "WellType", "District",
                    F.trim(_text("f0")).alias("Date"), *nums)
