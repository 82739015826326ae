"""Preset for the nine operational logs of an open-pit mine.

Everything specific to these logs lives here: schemas, date columns, asset
columns, vocabularies, unit factors, thresholds, the operating year, privacy
classes and the rule catalogue R01-R37.
"""

from __future__ import annotations

import hashlib
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import detail, fold, strip
from tidemark.operators.identity import attach_modal_key, recover_missing_keys
from tidemark.operators.sequence import previous_in_order
from tidemark.operators.standardize import (convert_units, label_map, normalize_label,
                                            recode_exact)
from tidemark.plans.spec import Rule, TableSpec, rule_order
from tidemark.sources.tables import TableSource

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


# Exception codes and the description shown in the log's Issue column.
CODES = {
    "DUP": "Exact copy of an earlier row",
    "MISSING": "Required value is absent",
    "EQUIP_UNKNOWN": "Asset name is not in the asset master",
    "DATE_UNPARSED": "Date text matches no accepted layout",
    "NEG_DURATION": "Duration or count is below zero",
    "OUTLIER": "Value outside its plausible range",
    "UNIT_MISMATCH": "Unit label does not suit the field",
    "BAD_CATEGORY": "Misspelt or non-standard label",
    "SEQ_CONTRADICTION": "Timestamps are in an impossible order",
    "CROSS_RECORD_CONFLICT": "Related values disagree",
    "PII": "Free text identifies a person",
    "PROXY": "Field could identify a person indirectly",
}

OPERATING_YEAR = 2026
MAX_DELAY_MINUTES = 480.0
DURATION_TOLERANCE_MINUTES = 5.0
SHIFT_OVERRUN_FACTOR = 1.5
MAX_QUANTITY = 50.0
METER_SENTINEL = 999999.0
GALLON_TO_LITRE = 3.78541

# Standard labels of the categorical columns, with the misspellings each
# maps (keys are folded: stripped and lower-cased).
LABELS = {
    ("Equipment_Events", "Status"): label_map(["Complete", "Closed", "Open"]),
    ("Equipment_Events", "Event_Type"): label_map(
        ["Start", "Stop", "Idle", "Inspection", "Fault"], {"strat": "Start"}),
    ("Delays_Downtime", "Delay_Category"): label_map(
        ["Weather", "Mechanical", "No Operator", "Operational", "Other"],
        {"mecanical": "Mechanical"}),
    ("Operator_Activities", "Activity_Type"): label_map(
        ["Hauling", "Loading", "Break", "Inspection"], {"hualing": "Hauling"}),
    ("Safety_Observations", "Category"): label_map(
        ["PPE", "Vehicle Interaction", "Housekeeping", "Procedure", "Production",
         "Environmental"], {"saftey": "Safety"}),
    ("Safety_Observations", "Severity"): label_map(["Low", "Medium", "High", "Critical"]),
    ("Maintenance_Notifications", "Priority"): label_map(
        ["P1", "P2", "P3"], {"urgent": "P1 (Urgent - non-standard label)"}),
    ("Maintenance_Notifications", "Notification_Type"): label_map(
        ["Breakdown", "Inspection", "Planned"], {"break down": "Breakdown"}),
    ("Access_Control", "Direction"): label_map(["Entry", "Exit"], {"in": "Entry", "out": "Exit"}),
    ("Access_Control", "Access_Result"): label_map(["Granted", "Denied"]),
}

# Exact, case-sensitive recode of course codes.
COURSE_CODE_RECODE = {"SAFE-1": "SAFE01"}

# Expected unit per exact reading type.
EXPECTED_UNITS = {"Rainfall": "mm", "Temperature": "C", "Noise": "dB", "Dust": "mg/m3"}


def _clean(sheet: str, col: str):
    return normalize_label(F.col(col), LABELS[(sheet, col)]).alias(f"{col}_Clean")


def _tags(spec_pii, spec_proxy=(), spec_sensitive=()):
    def add(df: DataFrame) -> DataFrame:
        if spec_pii:
            df = df.withColumn("_PII_Fields", F.lit(";".join(spec_pii)))
        if spec_sensitive:
            df = df.withColumn("_Sensitive_Fields", F.lit(";".join(spec_sensitive)))
        if spec_proxy:
            df = df.withColumn("_Proxy_Fields", F.lit(";".join(spec_proxy)))
        return df
    return add


def _outside(c, lo, hi):
    return (F.col(c) < lo) | (F.col(c) > hi)


# ---------------------------------------------------------------- sources

SOURCES = {
    "equipment_events": TableSource("equipment_events", "Equipment_Events", _schema(
        ("Event_ID", S), ("Event_Time", S), ("Equipment_Name", S), ("Event_Type", S),
        ("Status", S), ("Meter_Reading", D), ("Meter_Unit", S))),
    "delays_downtime": TableSource("delays_downtime", "Delays_Downtime", _schema(
        ("Delay_ID", S), ("Start_Time", S), ("End_Time", S), ("Equipment_Name", S),
        ("Delay_Category", S), ("Duration", D), ("Duration_Unit", S), ("Approved_By", S))),
    "operator_activities": TableSource("operator_activities", "Operator_Activities", _schema(
        ("Activity_ID", S), ("Activity_Start", S), ("Activity_End", S), ("Equipment_Name", S),
        ("Activity_Type", S), ("Operator_ID", S), ("Operator_Name", S), ("Quantity", D),
        ("Email", S), ("Mobile_Number", S), ("Home_Zone", S), ("Contractor_Group", S))),
    "shift_performance": TableSource("shift_performance", "Shift_Performance", _schema(
        ("Shift_Record_ID", S), ("Shift_Date", S), ("Equipment_Name", S),
        ("Scheduled_Hours", D), ("Actual_Hours", D), ("Loads", L), ("Availability_Pct", D),
        ("Utilisation_Pct", D), ("Fuel_Used", D), ("Fuel_Unit", S))),
    "safety_observations": TableSource("safety_observations", "Safety_Observations", _schema(
        ("Observation_ID", S), ("Observation_Date", S), ("Closed_Date", S),
        ("Equipment_Name", S), ("Category", S), ("Severity", S), ("Description", S),
        ("Observed_Person_ID", S), ("Reporter_ID", S))),
    "training_records": TableSource("training_records", "Training_Records", _schema(
        ("Training_Record_ID", S), ("Completion_Date", S), ("Expiry_Date", S),
        ("Course_Code", S), ("Score", D), ("Operator_Name", S), ("Certificate_Number", S),
        ("Medical_Fitness_Code", S), ("Home_Zone", S))),
    "maintenance_notifications": TableSource(
        "maintenance_notifications", "Maintenance_Notifications", _schema(
            ("Notification_ID", S), ("Raised_Date", S), ("Planned_Start", S),
            ("Actual_Start", S), ("Actual_End", S), ("Equipment_Name", S), ("Priority", S),
            ("Notification_Type", S), ("Downtime_Hours", D))),
    "environmental_readings": TableSource(
        "environmental_readings", "Environmental_Readings", _schema(
            ("Reading_ID", S), ("Reading_Time", S), ("Equipment_Nearby", S),
            ("Reading_Type", S), ("Value", D), ("Unit", S), ("Quality_Flag", S))),
    "access_control": TableSource("access_control", "Access_Control", _schema(
        ("Access_Event_ID", S), ("Event_Time", S), ("Direction", S), ("Access_Result", S),
        ("Badge_ID", S), ("Employee_ID", S), ("Employee_Name", S), ("Home_Zone", S),
        ("Contractor_Group", S))),
}

MASTER_TABLE = "equipment_aliases"
MASTER_SCHEMA = _schema(("Alias", S), ("Asset_Code", S), ("Display_Name", S), ("Asset_Class", S))


# ------------------------------------------------------- equipment events

def _events_derive(df):
    return df.select("*", _clean("Equipment_Events", "Status"),
                     _clean("Equipment_Events", "Event_Type"),
                     F.col("Meter_Reading").alias("Meter_Reading_Hours_AsRecorded"))


def _events_prepare(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Previous event of the same asset in (Event_ID, row_no) order, where it is the later one."""
    eligible = df.where(F.col("Event_Time_Parsed").isNotNull()
                        & F.col("Equipment_Name_Canonical").isNotNull())
    prev = previous_in_order(spark, eligible, "Equipment_Name_Canonical",
                             ["Event_ID", "row_no"], ["Event_Time_Parsed", "Event_ID"],
                             key="row_no", wanted=F.col("Event_Time_Parsed") < F.col("_prev_Event_Time_Parsed"))
    return df.join(prev, "row_no", "left")


def _events_rules():
    return [
        Rule("R01", "BAD_CATEGORY", "fold(Event_Type) = 'strat'",
             lambda: fold(F.col("Event_Type")) == "strat",
             lambda: detail("Event_Type '", F.col("Event_Type"), "' should be 'Start'")),
        Rule("R02", "OUTLIER", f"Meter_Reading = {METER_SENTINEL}",
             lambda: F.col("Meter_Reading") == METER_SENTINEL,
             lambda: detail("Meter_Reading ", F.col("Meter_Reading"), " is a placeholder")),
        Rule("R03", "UNIT_MISMATCH", "fold(Meter_Unit) = 'mins'",
             lambda: fold(F.col("Meter_Unit")) == "mins",
             lambda: detail("Meter_Unit '", F.col("Meter_Unit"),
                            "' on an hour meter; value kept as recorded")),
        Rule("R04", "SEQ_CONTRADICTION",
             "Event_Time before the previous event of the asset by Event_ID",
             lambda: F.col("Event_Time_Parsed") < F.col("_prev_Event_Time_Parsed"),
             lambda: detail("Event_Time ", F.col("Event_Time_Parsed"),
                            " is before ", F.col("_prev_Event_Time_Parsed"),
                            " of previous event ", F.col("_prev_Event_ID"))),
    ]


# ------------------------------------------------------------------ delays

def _delays_derive(df):
    return df.select("*", _clean("Delays_Downtime", "Delay_Category"),
                     convert_units(F.col("Duration"), F.col("Duration_Unit"),
                                   {"hours": 60.0}).alias("Duration_Minutes"))


def _delays_rules():
    def elapsed():
        return F.timestamp_diff("SECOND", F.col("Start_Time_Parsed"),
                                F.col("End_Time_Parsed")) / 60.0
    return [
        Rule("R05", "BAD_CATEGORY", "fold(Delay_Category) = 'mecanical'",
             lambda: fold(F.col("Delay_Category")) == "mecanical",
             lambda: detail("Delay_Category '", F.col("Delay_Category"),
                            "' should be 'Mechanical'")),
        Rule("R06", "MISSING", "Duration is null",
             lambda: F.col("Duration").isNull(), lambda: F.lit("Duration is missing")),
        Rule("R07", "NEG_DURATION", "Duration < 0",
             lambda: F.col("Duration") < 0,
             lambda: detail("Duration ", F.col("Duration"), " ", F.col("Duration_Unit"))),
        Rule("R08", "OUTLIER", f"Duration_Minutes > {MAX_DELAY_MINUTES}",
             lambda: F.col("Duration_Minutes") > MAX_DELAY_MINUTES,
             lambda: detail("Duration_Minutes ", F.col("Duration_Minutes"),
                            f" exceeds {MAX_DELAY_MINUTES:g}")),
        Rule("R09", "CROSS_RECORD_CONFLICT",
             f"|elapsed minutes - Duration_Minutes| > {DURATION_TOLERANCE_MINUTES}",
             lambda: F.abs(elapsed() - F.col("Duration_Minutes")) > DURATION_TOLERANCE_MINUTES,
             lambda: detail("stated ", F.col("Duration_Minutes"), " min, elapsed ",
                            F.round(elapsed(), 1), " min")),
        Rule("R10", "MISSING", "Approved_By is null",
             lambda: F.col("Approved_By").isNull(), lambda: F.lit("Approved_By is missing")),
    ]


# -------------------------------------------------------------- activities

ACTIVITY_PII = ("Operator_Name", "Email", "Mobile_Number")
ACTIVITY_PROXY = ("Home_Zone", "Contractor_Group")


def _activities_derive(df):
    df = df.select("*", _clean("Operator_Activities", "Activity_Type"))
    return _tags(ACTIVITY_PII, ACTIVITY_PROXY)(df)


def _activities_prepare(spark, df):
    return recover_missing_keys(df, "Operator_ID", "Operator_Name", "Operator_ID_Recovered")


def _activities_rules():
    return [
        Rule("R11", "BAD_CATEGORY", "fold(Activity_Type) = 'hualing'",
             lambda: fold(F.col("Activity_Type")) == "hualing",
             lambda: detail("Activity_Type '", F.col("Activity_Type"),
                            "' should be 'Hauling'")),
        Rule("R12", "MISSING", "Operator_ID is null (recovered by name where possible)",
             lambda: F.col("Operator_ID").isNull(),
             lambda: F.when(F.col("Operator_ID_Recovered").isNotNull(),
                            F.concat(F.lit("Operator_ID is missing; recovered as "),
                                     F.col("Operator_ID_Recovered")))
             .otherwise(F.lit("Operator_ID is missing; not recoverable"))),
        Rule("R13", "OUTLIER", f"Quantity > {MAX_QUANTITY}",
             lambda: F.col("Quantity") > MAX_QUANTITY,
             lambda: detail("Quantity ", F.col("Quantity"), f" exceeds {MAX_QUANTITY:g}")),
    ]


# ------------------------------------------------------------------ shifts

def _shifts_derive(df):
    return df.select("*", convert_units(F.col("Fuel_Used"), F.col("Fuel_Unit"),
                                        {"gallons": GALLON_TO_LITRE}).alias("Fuel_Used_Litres"))


def _shifts_rules():
    return [
        Rule("R14", "OUTLIER", f"Actual_Hours > Scheduled_Hours * {SHIFT_OVERRUN_FACTOR}",
             lambda: F.col("Actual_Hours") > F.col("Scheduled_Hours") * SHIFT_OVERRUN_FACTOR,
             lambda: detail("Actual_Hours ", F.col("Actual_Hours"), " vs Scheduled_Hours ",
                            F.col("Scheduled_Hours"))),
        Rule("R15", "NEG_DURATION", "Loads < 0",
             lambda: F.col("Loads") < 0, lambda: detail("Loads ", F.col("Loads"))),
        Rule("R16", "OUTLIER", "Availability_Pct outside [0, 1]",
             lambda: _outside("Availability_Pct", 0, 1),
             lambda: detail("Availability_Pct ", F.col("Availability_Pct"), " outside [0, 1]")),
        Rule("R17", "OUTLIER", "Utilisation_Pct outside [0, 1]",
             lambda: _outside("Utilisation_Pct", 0, 1),
             lambda: detail("Utilisation_Pct ", F.col("Utilisation_Pct"), " outside [0, 1]")),
        Rule("R18", "UNIT_MISMATCH", "fold(Fuel_Unit) = 'gallons'",
             lambda: fold(F.col("Fuel_Unit")) == "gallons",
             lambda: detail("Fuel_Unit '", F.col("Fuel_Unit"), "'; converted to litres")),
        Rule("R19", "CROSS_RECORD_CONFLICT", "Fuel_Used = 0 and Loads > 0",
             lambda: (F.col("Fuel_Used") == 0) & (F.col("Loads") > 0),
             lambda: detail(F.col("Loads"), " loads with no fuel used")),
    ]


# ------------------------------------------------------------------ safety

SAFETY_PII = ("Reporter_ID", "Observed_Person_ID")


def _safety_derive(df):
    df = df.select("*", _clean("Safety_Observations", "Category"),
                   _clean("Safety_Observations", "Severity"))
    return _tags(SAFETY_PII)(df)


def _safety_rules():
    return [
        Rule("R20", "BAD_CATEGORY", "fold(Category) = 'saftey'",
             lambda: fold(F.col("Category")) == "saftey",
             lambda: detail("Category '", F.col("Category"), "' should be 'Safety'")),
        Rule("R21", "SEQ_CONTRADICTION", "Closed_Date before Observation_Date",
             lambda: F.col("Closed_Date_Parsed") < F.col("Observation_Date_Parsed"),
             lambda: detail("closed ", F.col("Closed_Date_Parsed"), " before observed ",
                            F.col("Observation_Date_Parsed"))),
        Rule("R22", "MISSING", "Description is null",
             lambda: F.col("Description").isNull(), lambda: F.lit("Description is missing")),
        Rule("R23", "PII", "Description contains Observed_Person_ID",
             lambda: F.col("Description").contains(F.col("Observed_Person_ID")),
             lambda: detail("Description names person ", F.col("Observed_Person_ID"))),
    ]


# ---------------------------------------------------------------- training

TRAINING_PII = ("Operator_Name", "Certificate_Number")
TRAINING_SENSITIVE = ("Medical_Fitness_Code",)
TRAINING_PROXY = ("Home_Zone",)


def _training_derive(df):
    df = df.select("*", recode_exact(F.col("Course_Code"), COURSE_CODE_RECODE)
                   .alias("Course_Code_Clean"))
    return _tags(TRAINING_PII, TRAINING_PROXY, TRAINING_SENSITIVE)(df)


def _training_rules():
    return [
        Rule("R24", "BAD_CATEGORY", "Course_Code = 'SAFE-1' exactly",
             lambda: F.col("Course_Code") == "SAFE-1",
             lambda: F.lit("Course_Code 'SAFE-1' should be 'SAFE01'")),
        Rule("R25", "SEQ_CONTRADICTION", "Expiry_Date before Completion_Date",
             lambda: F.col("Expiry_Date_Parsed") < F.col("Completion_Date_Parsed"),
             lambda: detail("expires ", F.col("Expiry_Date_Parsed"), " before completion ",
                            F.col("Completion_Date_Parsed"))),
        Rule("R26", "OUTLIER", "Score outside [0, 100]",
             lambda: _outside("Score", 0, 100),
             lambda: detail("Score ", F.col("Score"), " outside [0, 100]")),
    ]


# ------------------------------------------------------------- maintenance

def _maintenance_derive(df):
    return df.select("*", _clean("Maintenance_Notifications", "Priority"),
                     _clean("Maintenance_Notifications", "Notification_Type"))


def _maintenance_rules():
    return [
        Rule("R27", "BAD_CATEGORY", "fold(Priority) = 'urgent'",
             lambda: fold(F.col("Priority")) == "urgent",
             lambda: detail("Priority '", F.col("Priority"), "' is not a P1-P3 label")),
        Rule("R28", "NEG_DURATION", "Downtime_Hours < 0",
             lambda: F.col("Downtime_Hours") < 0,
             lambda: detail("Downtime_Hours ", F.col("Downtime_Hours"))),
        Rule("R29", "SEQ_CONTRADICTION", "Actual_Start before Raised_Date",
             lambda: F.col("Actual_Start_Parsed") < F.col("Raised_Date_Parsed"),
             lambda: detail("started ", F.col("Actual_Start_Parsed"), " before raised ",
                            F.col("Raised_Date_Parsed"))),
        Rule("R30", "CROSS_RECORD_CONFLICT", "Actual_End null while Downtime_Hours is set",
             lambda: F.col("Actual_End").isNull() & F.col("Downtime_Hours").isNotNull(),
             lambda: detail("Downtime_Hours ", F.col("Downtime_Hours"), " without Actual_End")),
    ]


# ------------------------------------------------------------- environment

def _environment_rules():
    def expected():
        m = F.create_map(*[x for k, v in EXPECTED_UNITS.items() for x in (F.lit(k), F.lit(v))])
        return F.try_element_at(m, F.col("Reading_Type"))
    return [
        Rule("R31", "UNIT_MISMATCH", "Unit differs from the unit of its Reading_Type",
             lambda: expected().isNotNull()
             & (F.col("Unit").isNull() | (strip(F.col("Unit")) != expected())),
             lambda: detail(F.col("Reading_Type"), " in '", F.col("Unit"),
                            "', expected '", expected(), "'")),
        Rule("R32", "OUTLIER", "Rainfall below zero",
             lambda: (F.col("Reading_Type") == "Rainfall") & (F.col("Value") < 0),
             lambda: detail("Rainfall ", F.col("Value"))),
        Rule("R33", "OUTLIER", "Dust above 100",
             lambda: (F.col("Reading_Type") == "Dust") & (F.col("Value") > 100),
             lambda: detail("Dust ", F.col("Value"))),
        Rule("R34", "MISSING", "Quality_Flag is null",
             lambda: F.col("Quality_Flag").isNull(), lambda: F.lit("Quality_Flag is missing")),
    ]


# ------------------------------------------------------------------ access

ACCESS_PII = ("Employee_Name", "Badge_ID")
ACCESS_PROXY = ("Home_Zone", "Contractor_Group")


def _access_derive(df):
    df = df.select("*", _clean("Access_Control", "Direction"),
                   _clean("Access_Control", "Access_Result"))
    return _tags(ACCESS_PII, ACCESS_PROXY)(df)


def _access_prepare(spark, df):
    return attach_modal_key(df, "Employee_ID", "Employee_Name", "_modal_employee_id")


def _access_rules():
    return [
        Rule("R35", "MISSING", "Badge_ID is null",
             lambda: F.col("Badge_ID").isNull(), lambda: F.lit("Badge_ID is missing")),
        Rule("R36", "CROSS_RECORD_CONFLICT",
             "Employee_ID differs from the modal ID of its Employee_Name",
             lambda: F.col("_modal_employee_id_conflict"),
             lambda: detail("Employee_ID ", F.col("Employee_ID"), ", usual ID for the name ",
                            F.col("_modal_employee_id"))),
        Rule("R37", "OUTLIER", f"year of Event_Time is not {OPERATING_YEAR}",
             lambda: F.year(F.col("Event_Time_Parsed")) != OPERATING_YEAR,
             lambda: detail("Event_Time year ", F.year(F.col("Event_Time_Parsed")),
                            f" outside operating year {OPERATING_YEAR}")),
    ]


# ------------------------------------------------------------------- specs

SPECS = [
    TableSpec(SOURCES["equipment_events"], ("Event_Time",), "Equipment_Name",
              _events_derive, _events_prepare, _events_rules,
              ("Status_Clean", "Event_Type_Clean", "Meter_Reading_Hours_AsRecorded"),
              cross_rules={"R04": ("Equipment_Name_Canonical",
                                   ("Event_ID", "Event_Time_Parsed",
                                    "Equipment_Name_Canonical", "row_no"))}),
    TableSpec(SOURCES["delays_downtime"], ("Start_Time", "End_Time"), "Equipment_Name",
              _delays_derive, None, _delays_rules,
              ("Delay_Category_Clean", "Duration_Minutes")),
    TableSpec(SOURCES["operator_activities"], ("Activity_Start", "Activity_End"),
              "Equipment_Name", _activities_derive, _activities_prepare, _activities_rules,
              ("Activity_Type_Clean", "Operator_ID_Recovered", "_PII_Fields", "_Proxy_Fields"),
              pii=ACTIVITY_PII, proxy=ACTIVITY_PROXY, pseudonymous=("Operator_ID",),
              cross_rules={"R12": ("Operator_Name", ("Operator_ID", "Operator_Name", "row_no"))}),
    TableSpec(SOURCES["shift_performance"], ("Shift_Date",), "Equipment_Name",
              _shifts_derive, None, _shifts_rules, ("Fuel_Used_Litres",)),
    TableSpec(SOURCES["safety_observations"], ("Observation_Date", "Closed_Date"),
              "Equipment_Name", _safety_derive, None, _safety_rules,
              ("Category_Clean", "Severity_Clean", "_PII_Fields"),
              pii=SAFETY_PII, pseudonymous=SAFETY_PII),
    TableSpec(SOURCES["training_records"], ("Completion_Date", "Expiry_Date"), None,
              _training_derive, None, _training_rules,
              ("Course_Code_Clean", "_PII_Fields", "_Sensitive_Fields", "_Proxy_Fields"),
              pii=TRAINING_PII, proxy=TRAINING_PROXY, sensitive=TRAINING_SENSITIVE),
    TableSpec(SOURCES["maintenance_notifications"],
              ("Raised_Date", "Planned_Start", "Actual_Start", "Actual_End"), "Equipment_Name",
              _maintenance_derive, None, _maintenance_rules,
              ("Priority_Clean", "Notification_Type_Clean")),
    TableSpec(SOURCES["environmental_readings"], ("Reading_Time",), "Equipment_Nearby",
              None, None, _environment_rules, ()),
    TableSpec(SOURCES["access_control"], ("Event_Time",), None,
              _access_derive, _access_prepare, _access_rules,
              ("Direction_Clean", "Access_Result_Clean", "_PII_Fields", "_Proxy_Fields"),
              pii=ACCESS_PII, proxy=ACCESS_PROXY, pseudonymous=("Employee_ID",),
              cross_rules={"R36": ("Employee_Name", ("Employee_ID", "Employee_Name", "row_no"))}),
]

SPEC_BY_NAME = {s.source.name: s for s in SPECS}
SPEC_BY_SHEET = {s.sheet: s for s in SPECS}
TABLE_NAMES = [s.source.name for s in SPECS]
RULE_NAMES = [f"R{i:02d}" for i in range(1, 38)]
RULE_ORDER = rule_order(RULE_NAMES)


# Modules whose code decides what the audit finds.
RULE_MODULES = ("functions.text", "functions.timestamps", "operators.dedupe", "operators.entities", "operators.identity",
                "operators.sequence", "operators.standardize", "plans.audit", "plans.mining", "plans.spec", "sources.tables")


def rules_version() -> str:
    """Version of the rule set: the digest of all code that decides what is an issue.

    So it changes with any predicate, factor, date layout, label or null token.
    """
    digest = hashlib.sha256()
    for name in RULE_MODULES:
        spec = find_spec(f"tidemark.{name}")
        digest.update(spec.loader.get_source(spec.name).encode())
    return "mine-rules-2." + digest.hexdigest()[:12]
