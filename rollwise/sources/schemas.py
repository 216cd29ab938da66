"""Declared schemas of the input tables, in delivery column order.

Readers use them instead of inferring types, so a malformed file fails or is
quarantined instead of silently changing a column type.
"""

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

_TYPES = {"double": DoubleType(), "int": IntegerType(), "bigint": LongType(), "string": StringType()}

SCHEMAS_DDL = {
    "application_train": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
        "FLAG_OWN_REALTY string, CNT_CHILDREN double, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
        "AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, "
        "NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, "
        "REGION_POPULATION_RELATIVE double, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, "
        "DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, FLAG_MOBIL int, "
        "FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_CONT_MOBILE int, FLAG_PHONE int, FLAG_EMAIL int, "
        "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, "
        "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, DAYS_LAST_PHONE_CHANGE bigint, "
        "FLAG_DOCUMENT_2 int, FLAG_DOCUMENT_3 int, FLAG_DOCUMENT_4 int, FLAG_DOCUMENT_5 int, "
        "FLAG_DOCUMENT_6 int, FLAG_DOCUMENT_7 int, FLAG_DOCUMENT_8 int, FLAG_DOCUMENT_9 int, "
        "FLAG_DOCUMENT_10 int, FLAG_DOCUMENT_11 int, FLAG_DOCUMENT_12 int, FLAG_DOCUMENT_13 int, "
        "FLAG_DOCUMENT_14 int, FLAG_DOCUMENT_15 int, FLAG_DOCUMENT_16 int, FLAG_DOCUMENT_17 int, "
        "FLAG_DOCUMENT_18 int, FLAG_DOCUMENT_19 int, FLAG_DOCUMENT_20 int, FLAG_DOCUMENT_21 int, "
        "AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "application_test": (
        "SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
        "FLAG_OWN_REALTY string, CNT_CHILDREN double, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
        "AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, "
        "NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, "
        "REGION_POPULATION_RELATIVE double, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, "
        "DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, FLAG_MOBIL int, "
        "FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_CONT_MOBILE int, FLAG_PHONE int, FLAG_EMAIL int, "
        "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, "
        "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, DAYS_LAST_PHONE_CHANGE bigint, "
        "FLAG_DOCUMENT_2 int, FLAG_DOCUMENT_3 int, FLAG_DOCUMENT_4 int, FLAG_DOCUMENT_5 int, "
        "FLAG_DOCUMENT_6 int, FLAG_DOCUMENT_7 int, FLAG_DOCUMENT_8 int, FLAG_DOCUMENT_9 int, "
        "FLAG_DOCUMENT_10 int, FLAG_DOCUMENT_11 int, FLAG_DOCUMENT_12 int, FLAG_DOCUMENT_13 int, "
        "FLAG_DOCUMENT_14 int, FLAG_DOCUMENT_15 int, FLAG_DOCUMENT_16 int, FLAG_DOCUMENT_17 int, "
        "FLAG_DOCUMENT_18 int, FLAG_DOCUMENT_19 int, FLAG_DOCUMENT_20 int, FLAG_DOCUMENT_21 int, "
        "AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "bureau": (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE bigint, DAYS_ENDDATE_FACT bigint, "
        "AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, AMT_ANNUITY double"
    ),
    "bureau_balance": (
        "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string"
    ),
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, "
        "FLAG_LAST_APPL_PER_CONTRACT string, NFLAG_LAST_APPL_IN_DAY int, RATE_DOWN_PAYMENT double, "
        "NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, "
        "NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, "
        "NAME_GOODS_CATEGORY string, NAME_PORTFOLIO string, NAME_PRODUCT_TYPE string, CHANNEL_TYPE string, "
        "SELLERPLACE_AREA bigint, NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, NAME_YIELD_GROUP string, "
        "DAYS_FIRST_DRAWING bigint, DAYS_FIRST_DUE bigint, DAYS_LAST_DUE_1ST_VERSION bigint, "
        "DAYS_LAST_DUE bigint, DAYS_TERMINATION bigint, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
        "DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_INST_MIN_REGULARITY double, AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
        "AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double, "
        "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, CNT_INSTALMENT_MATURE_CUM double, "
        "NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
}


def schema_of(table: str) -> StructType:
    """The declared schema of an input table."""
    fields = []
    for part in SCHEMAS_DDL[table].split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _TYPES[dtype], True))
    return StructType(fields)

