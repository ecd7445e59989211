"""Schema definitions for all tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema``, overriding the types of existing columns and appending new ones."""
    return columns(**{field.name: field.dataType for field in schema} | types)


# Sales warehouse

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
LOCATIONS = "erp_loc_a101"
DEMOGRAPHICS = "erp_cust_az12"
CATEGORIES = "erp_px_cat_g1v2"

LOAD_TIME = "dwh_create_time"
MAX_TEXT_LENGTH = 50
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")

# The raw tables in load order: CRM first, then ERP.
BRONZE_SCHEMAS = {
    CUSTOMERS: columns(
        cst_id=LONG,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gender=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=LONG,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_order_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=LONG,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

_SILVER_SCHEMA_OVERRIDES = {
    PRODUCTS: columns(
        prd_id=LONG,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: extend_schema(
        BRONZE_SCHEMAS[SALES],
        **dict.fromkeys(SALES_DATE_COLUMNS, DATE),
        sls_sales=LONG,
        sls_price=LONG
    ),
}

SILVER_SCHEMAS = {
    name: extend_schema(schema, **{LOAD_TIME: TIMESTAMP})
    for name, schema in (BRONZE_SCHEMAS | _SILVER_SCHEMA_OVERRIDES).items()
}

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCT = "dim_product"
FACT_SALES = "fact_sales"

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: columns(
        customer_key=LONG,
        customer_id=LONG,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCT: columns(
        product_key=LONG,
        product_id=LONG,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: columns(
        order_number=TEXT,
        product_key=LONG,
        customer_key=LONG,
        order_date=DATE,
        ship_date=DATE,
        due_date=DATE,
        sales=LONG,
        quantity=INT,
        price=LONG,
    ),
}

# Healthcare

ADMISSIONS = "heart_data"
STAFFING = "hospital_staffing"
NAME_RULES = "facility_name_rules"
PATIENTS = "patient"
SERVICES = "medical_services"

# The columns of the admissions table, in file order.
_ADMISSION_COLUMNS = """
    sno mrd_no doa dod age gender rural type_of_admission month_year duration_of_stay
    duration_of_intensive_unit_stay outcome smoking alcohol dm htn cad prior_cmp ckd hb tlc
    platelets glucose urea creatinine bnp raised_cardiac_enzymes ef severe_anaemia anaemia
    stable_angina acs stemi atypical_chest_pain heart_failure hfref hfnef valvular chb sss aki
    cva_infract cva_bleed af vt psvt congenital uti neuro_cardiogenic_syncope orthostatic
    infective_endocarditis dvt cardiogenic_shock shock pulmonary_embolism chest_infection
""".split()

VALID_AGE_RANGE = (0, 120)
STAY_KEY = ("mrd_no", "doa", "dod")
LAB_COLUMNS = ("hb", "tlc", "platelets", "glucose", "urea", "creatinine", "bnp", "ef")
ADMISSION_FLAGS = tuple(
    name
    for name in _ADMISSION_COLUMNS[_ADMISSION_COLUMNS.index("smoking") :]
    if name not in LAB_COLUMNS
)

CONDITIONS = (
    "overweight",
    "arthritis",
    "diabetes",
    "hyperlipidemia",
    "back_pain",
    "anxiety",
    "allergic_rhinitis",
    "reflux_esophagitis",
    "asthma",
)

HEALTHCARE_SCHEMAS = {
    ADMISSIONS: extend_schema(
        columns(**dict.fromkeys(_ADMISSION_COLUMNS, TEXT)),
        age=INT,
        duration_of_stay=INT,
        duration_of_intensive_unit_stay=INT,
    ),
    STAFFING: columns(
        year=INT,
        facility_number=LONG,
        facility_name=TEXT,
        begin_date=DATE,
        end_date=DATE,
        county_name=TEXT,
        type_of_control=TEXT,
        hours_type=TEXT,
        productive_hours=LONG,
        productive_hours_per_adjusted_patient_day=DOUBLE,
    ),
    NAME_RULES: columns(rule_no=LONG, name_prefix=TEXT, standard_name=TEXT),
    PATIENTS: columns(patient_id=TEXT, age=INT, readmis=TEXT),
    SERVICES: columns(
        patient_id=TEXT, services=TEXT, **dict.fromkeys(CONDITIONS, TEXT)
    ),
}

# Source files, one row per unparsed line

DELIVERY = "extract_lines"
LINES_SCHEMA = columns(file_name=TEXT, line_no=LONG, target_table=TEXT, line_text=TEXT)
REJECTED_LINES_SCHEMA = columns(
    file_name=TEXT,
    line_no=LONG,
    target_table=TEXT,
    reason=TEXT,
    column_name=TEXT,
    line_text=TEXT,
)

INPUT_SCHEMAS = BRONZE_SCHEMAS | HEALTHCARE_SCHEMAS | {DELIVERY: LINES_SCHEMA}
