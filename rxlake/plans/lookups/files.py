"""Load raw register, hierarchy and code mapping files: CSVs with any delimiter or headers, and Excel workbooks.

Invalid files are logged to `skipped_files` with a reason and do not fail the job.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_substr,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rxlake.functions.headers import (
    compact,
    find_leftmost_position,
    lower_snake,
    find_position_by_substring,
    find_position_by_priority,
    upper_snake,
)
from rxlake.functions.text import (
    clean_code,
    file_name,
    matches_glob,
    trim_to_null,
    null_if_token,
    or_empty,
    pad_code,
    strip,
)
from rxlake.operators.frames import parse_or_drop
from rxlake.operators.ordering import first_per_key, last_per_key
from rxlake.sources import delimited
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import materialize, releases_scratch
from rxlake.sources.tables import read_lookup_files
from rxlake.sources.workbooks import read_first_sheets

Headers = Mapping[str, Sequence[str]]

# Accepted source headers for each column, in upper snake case and in priority order.
TRUST_HEADERS = {
    "ods_code": ("ORGANISATION_CODE", "ODSCODE", "ODS_CODE"),
    "icb_code": ("HIGH_LEVEL_HEALTH_GEOGRAPHY", "ICB_CODE"),
}
CROSSWALK_HEADERS = {
    "product_level": ("VMP_VMPP_AMP_AMPP", "LEVEL", "VMP_LEVEL"),
    "bnf_code": ("BNF_CODE", "BNF"),
    "snomed_code": ("SNOMED_CODE", "SNOMED"),
}
SUPERSESSION_HEADERS = {
    "vmp_prev": ("VMPPREV", "VMP_PREV"),
    "vmp_new": ("VMPNEW", "VMP_NEW"),
}
CONCESSION_HEADERS = {
    "year_month": ("YEARMONTH", "YEAR_MONTH"),
    "vmp": ("VMP",),
    "price_concession": ("PRICE_CONCESSION",),
}

TRUST_GLOB = "trusts_*.csv"
_LOCK_FILE_PREFIX = "~$"

SNAPSHOT_GLOB = "bnf_code_current_*_version_88.csv"

# Accepted headers for the presentation code, in compact style and in priority order.
CODE_HEADERS = (
    "bnfpresentationcode",
    "presentationcode",
    "prescode",
    "bnfprescode",
    "bnfcode15",
    "bnf15",
)

# If no header matches, a column qualifies as the code column when at least this fraction of values match the pattern.
CODE_PATTERN = "[0-9]{15}"
MIN_CODE_SHARE = 0.6

# The remaining snapshot columns, each with the compact header aliases accepted in addition to its own name.
DETAIL_ALIASES = {
    "year_month": ("yyyymm", "period", "datemm", "dateyyyymm"),
    "bnf_chapter": ("chapter", "chaptername"),
    "bnf_chapter_code": ("chaptercode",),
    "bnf_section": ("sectionname",),
    "bnf_section_code": ("sectioncode",),
    "bnf_paragraph": ("paragraphname",),
    "bnf_paragraph_code": ("paragraphcode",),
    "bnf_subparagraph": ("subparagraph", "subparagraphname"),
    "bnf_subparagraph_code": ("subparagraphcode",),
    "bnf_chemical_substance": ("chemical", "chemicalsubstance"),
    "bnf_chemical_substance_code": ("chemicalsubstancecode", "chemicalcode"),
    "bnf_presentation": ("presentation", "presname"),
}

# Substrings that identify each code column in a lower snake case header, in priority order.
HEADER_PARTS = {
    "snomed_code": (
        "snomed_code",
        "snomed",
        "sctid",
        "dmd_product_code",
        "dm_d_product_code",
        "dm_d_product",
        "product_code",
    ),
    "bnf_code": ("bnf_code", "bnfcode", "bnf"),
}

_HEADER_NAMES = {"snomed_code": "snomed_header", "bnf_code": "bnf_header"}
_PER_FILE_COLUMNS = ("path", "modified_at", *_HEADER_NAMES.values(), *HEADER_PARTS)


def lookup_files(spark: SparkSession, data_dir: str, glob: str) -> DataFrame:
    """Return the lookup files whose name matches `glob`."""
    return read_lookup_files(spark, data_dir).filter(
        matches_glob(file_name("path"), glob)
    )


def is_lock_file() -> Column:
    """Return whether `path` is the lock file that a spreadsheet application creates for an open file."""
    return file_name("path").startswith(_LOCK_FILE_PREFIX)


def _with_column_positions(files: DataFrame, headers: Headers) -> DataFrame:
    """Add each required column's position in the file under its name, and set `problem` if one is missing."""
    with_positions = files.withColumn(
        "header", transform("header", upper_snake)
    ).withColumns(
        {
            name: find_position_by_priority("header", candidates)
            for name, candidates in headers.items()
        }
    )
    errors = (
        when(isnull(name), f"no {candidates[0]} column")
        for name, candidates in headers.items()
    )
    return with_positions.withColumn("problem", coalesce("problem", *errors))


def _column_no() -> Column:
    return (col("pos") + 1).alias("column_no")


def explode_csv_cells(csv_files: DataFrame) -> DataFrame:
    """Explode opened CSV files into one row per raw cell that has a header, converting null tokens to null."""
    records = delimited.read_records(csv_files, "path", "header")
    cells = records.select(
        "path", "record_no", posexplode(arrays_zip("header", "cells"))
    )
    return cells.filter(col("col.header").isNotNull()).select(
        "path",
        "record_no",
        _column_no(),
        col("col.header").alias("column_name"),
        null_if_token("col.cells").alias("cell"),
    )


def normalize_header_styles(csv_files: DataFrame) -> DataFrame:
    """Return each header of the opened files in three naming styles, flagging collisions in upper snake case."""
    headers = (
        csv_files.select("path", posexplode_outer("header"))
        .filter(col("pos").isNotNull())
        .select(
            "path",
            _column_no(),
            col("col").alias("column_name"),
            upper_snake("col").alias("upper_snake"),
            lower_snake("col").alias("lower_snake"),
            compact("col").alias("compact"),
        )
    )
    return headers.withColumn(
        "collides", count("*").over(Window.partitionBy("path", "upper_snake")) > 1
    )


def read_trust_board_pairs(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the first care board listed per register file and trust. Null tokens are kept: `NA` is a valid code."""
    csv_files = _with_column_positions(delimited.open_files(files), TRUST_HEADERS)
    output.report_skipped(csv_files)
    records = delimited.read_records(
        csv_files, "path", *TRUST_HEADERS, only_if=isnull("problem")
    )
    pairs = records.select(
        "path",
        *(or_empty(delimited.cell_at(name)).alias(name) for name in TRUST_HEADERS),
        "record_no",
    )
    return first_per_key(pairs, ["path", "ods_code"], "record_no")


def read_workbook_rows(
    files: DataFrame, output: OutputFolder | None, *layouts: Headers
) -> list[DataFrame]:
    """Return, per layout, the `path`, `sheet_row` and columns of non-empty rows in first sheets with all its columns.

    Each workbook is parsed once. Workbooks that match no layout are reported to `output`, if provided.
    """
    is_lock = is_lock_file()
    sheets = materialize(read_first_sheets(files.filter(~is_lock)))
    per_layout = [_with_column_positions(sheets, headers) for headers in layouts]
    errors = (
        reduce(
            DataFrame.unionByName, [df.select("path", "problem") for df in per_layout]
        )
        .groupBy("path")
        .agg(when(count("problem") == count("*"), F.min("problem")).alias("problem"))
    )
    if output:
        output.report_skipped(
            errors.union(files.filter(is_lock).select("path", lit("lock file")))
        )

    def extract_non_empty_rows(df: DataFrame, columns: list[str]) -> DataFrame:
        rows = df.filter(col("problem").isNull()).select(
            "path", *columns, inline("rows")
        )
        values = rows.select(
            "path",
            "sheet_row",
            *(delimited.cell_at(name).alias(name) for name in columns),
        )
        return values.dropna(how="all", subset=columns)

    return [
        extract_non_empty_rows(df, list(headers))
        for df, headers in zip(per_layout, layouts)
    ]


def read_lookup_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all lookup CSV files, regardless of delimiter, into one long-format table of string cells."""
    csv_files = delimited.open_files(lookup_files(spark, data_dir, "*.csv"))
    OutputFolder(spark, out_dir).report_skipped(csv_files)
    return explode_csv_cells(csv_files)


def normalize_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the headers of every lookup CSV file and flag name collisions."""
    return normalize_header_styles(
        delimited.open_files(lookup_files(spark, data_dir, "*.csv"))
    )


def load_trust_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trust registers as (trust, care board) pairs."""
    return read_trust_board_pairs(
        lookup_files(spark, data_dir, TRUST_GLOB), OutputFolder(spark, out_dir)
    )


@releases_scratch
def load_crosswalk_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the crosswalk workbooks as strings, skipping corrupt files, lock files and files with missing columns."""
    return read_workbook_rows(
        lookup_files(spark, data_dir, "*.xlsx"),
        OutputFolder(spark, out_dir),
        CROSSWALK_HEADERS,
    )[0]


def _open(files: DataFrame) -> DataFrame:
    return delimited.open_files(files).withColumn(
        "compact_header", transform("header", compact)
    )


def _best_column_by_content(
    records: DataFrame, pattern: str, min_match_rate: float
) -> DataFrame:
    cells = records.select(
        "path", "record_no", posexplode(F.slice("cells", 1, col("width")))
    )
    match_counts = cells.groupBy("path", "pos").agg(
        count_if(strip("col").rlike(rf"\A(?:{pattern})\z")).alias("matches"),
        F.max("record_no").alias("records"),
    )
    best_matches = match_counts.groupBy("path").agg(
        min_by(col("pos") + 1, struct(-col("matches"), "pos")).alias("by_content"),
        (F.max("matches") / F.max("records")).alias("match_share"),
    )
    return best_matches.filter(col("match_share") >= min_match_rate)


def find_code_columns(
    files: DataFrame,
    pattern: str = CODE_PATTERN,
    min_match_rate: float = MIN_CODE_SHARE,
) -> DataFrame:
    """Detect the presentation code column of each (`path`, `content`) file, recording the method in `found_by`.

    Records are read only for files without a known header.
    """
    csv_files = _open(files).withColumn(
        "by_alias", find_position_by_priority("compact_header", CODE_HEADERS)
    )
    records = delimited.read_records(
        csv_files, "path", size("header").alias("width"), only_if=isnull("by_alias")
    )
    column_no = coalesce("by_alias", "by_content")
    found_by = (
        when(isnotnull("problem"), "unreadable")
        .when(isnotnull("by_alias"), "alias")
        .when(isnotnull("by_content"), "content")
        .otherwise("none")
    )
    return csv_files.join(
        _best_column_by_content(records, pattern, min_match_rate), "path", "left"
    ).select(
        "path",
        found_by.alias("found_by"),
        column_no.alias("column_no"),
        try_element_at("header", column_no).alias("column_name"),
        "match_share",
    )


def read_hierarchy_rows(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the first record per snapshot file and padded presentation code, with canonical column names."""
    code_columns = materialize(find_code_columns(files))
    skip_reason = when(col("found_by") == "unreadable", "unreadable").when(
        isnull("column_no"), "no code column"
    )
    output.report_skipped(code_columns.withColumn("problem", skip_reason))

    with_positions = _open(
        files.join(
            code_columns.filter(col("column_no").isNotNull()).select(
                "path", "column_no"
            ),
            "path",
        )
    ).withColumns(
        {
            name: find_leftmost_position(
                "compact_header", (name.replace("_", ""), *aliases)
            )
            for name, aliases in DETAIL_ALIASES.items()
        },
    )
    file_month = regexp_substr(file_name("path"), lit("(?<=bnf_code_current_)[0-9]{6}"))
    records = delimited.read_records(
        with_positions,
        "path",
        "column_no",
        *DETAIL_ALIASES,
        when(isnull("year_month"), file_month).alias("file_month"),
    )
    details = {name: delimited.value_at(name) for name in DETAIL_ALIASES}
    details["year_month"] = coalesce(details["year_month"], "file_month")
    valid_records = parse_or_drop(
        records, code=trim_to_null(delimited.value_at("column_no"))
    )
    rows = valid_records.withColumns(
        {**details, "bnf_presentation_code": pad_code("code")}
    )
    return first_per_key(
        rows, ["path", "bnf_presentation_code"], "record_no", keep=list(details)
    )


def detect_code_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the presentation code column of each hierarchy snapshot by header, falling back to its values."""
    return find_code_columns(lookup_files(spark, data_dir, SNAPSHOT_GLOB))


@releases_scratch
def load_hierarchy_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all hierarchy snapshots into one table. Files without a month column use the month in the file name."""
    return read_hierarchy_rows(
        lookup_files(spark, data_dir, SNAPSHOT_GLOB), OutputFolder(spark, out_dir)
    )


def _with_code_positions(files: DataFrame) -> DataFrame:
    with_positions = files.withColumn(
        "header", transform("header", lower_snake)
    ).withColumns(
        {
            code: find_position_by_substring("header", substrings)
            for code, substrings in HEADER_PARTS.items()
        }
    )
    errors = (when(isnull(code), f"no column for {code}") for code in HEADER_PARTS)
    headers = {
        name: try_element_at("header", col(code))
        for code, name in _HEADER_NAMES.items()
    }
    return with_positions.withColumns(
        headers | {"problem": coalesce("problem", *errors)}
    )


def read_code_pairs(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the cleaned `snomed_code` and `bnf_code` of every CSV or workbook record that has both.

    Rows include `path`, `modified_at`, `record_no` and the two matched headers. Invalid files are reported as skipped.
    """
    lower_path = lower("path")
    data_files = files.filter(~is_lock_file())
    csv_files = _with_code_positions(
        delimited.open_files(data_files.filter(lower_path.endswith(".csv")))
    )
    workbooks = data_files.filter(lower_path.endswith(".xlsx"))
    sheets = materialize(read_first_sheets(workbooks)).join(
        workbooks.select("path", "modified_at"), "path"
    )
    sheets = _with_code_positions(sheets)
    lock_files = files.filter(is_lock_file()).withColumn("problem", lit("lock file"))
    output.report_skipped(
        reduce(
            DataFrame.unionByName,
            [df.select("path", "problem") for df in (csv_files, sheets, lock_files)],
        ).distinct()
    )

    records = delimited.read_records(
        csv_files, *_PER_FILE_COLUMNS, only_if=isnull("problem")
    ).unionByName(
        sheets.filter(col("problem").isNull())
        .select(*_PER_FILE_COLUMNS, inline("rows"))
        .withColumnRenamed("sheet_row", "record_no"),
    )
    codes = {code: clean_code(delimited.value_at(code)) for code in HEADER_PARTS}
    return parse_or_drop(records, **codes).drop("cells")


@releases_scratch
def resolve_mapping_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map product codes to presentation codes directly from raw CSV files and workbooks.

    Both columns are matched by header substring, and no level column is required. Duplicates are resolved by
    latest file modification time, then greatest path, then first record.
    """
    pairs = read_code_pairs(
        read_lookup_files(spark, data_dir), OutputFolder(spark, out_dir)
    )
    output_columns = ["bnf_code", "path", *_HEADER_NAMES.values()]
    return last_per_key(
        pairs,
        ["snomed_code"],
        "modified_at",
        "path",
        -col("record_no"),
        keep=output_columns,
    )
