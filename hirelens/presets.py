"""Column lists and parameters of the job-posting analysis."""

SOURCES = ("a", "b")

# Raw feed columns parsed as numbers and as dates.
NUMERIC_RAW = ["salary_usd", "salary_local", "years_experience", "remote_ratio",
               "job_description_length", "benefits_score"]
DATE_RAW = ["posting_date", "application_deadline"]

# Text columns that lose surrounding whitespace (job_id is kept exactly).
TEXT_COLUMNS = ["job_title", "salary_currency", "experience_level", "employment_type",
                "company_location", "employee_residence", "company_size", "required_skills",
                "education_required", "industry", "company_name"]

# Numbers imputed with the median after cleaning.
IMPUTED_NUMBERS = ["salary_usd", "salary_local", "remote_ratio", "years_experience",
                   "job_description_length", "benefits_score", "days_to_deadline",
                   "experience_level_ord", "education_required_ord"]

# Columns clipped to the IQR fences of the deduplicated source.
CAPPED_COLUMNS = ["salary_usd", "salary_local", "years_experience",
                  "job_description_length", "benefits_score"]

# Cleaned table layout, in output order.
CLEAN_SCHEMA_DDL = (
    "source_file string, row_ord bigint, job_id string, job_title string, salary_usd double, "
    "salary_local double, salary_currency string, experience_level string, employment_type string, "
    "company_location string, employee_residence string, company_size string, remote_ratio double, "
    "required_skills string, education_required string, years_experience double, industry string, "
    "posting_date string, application_deadline string, job_description_length double, "
    "benefits_score double, company_name string, days_to_deadline double, skills_count bigint, "
    "home_country_match bigint, experience_level_ord double, education_required_ord double"
)
CLEAN_COLUMNS = [part.strip().split(" ")[0] for part in CLEAN_SCHEMA_DDL.split(",")]

# Numeric columns of the merged table (row_ord excluded).
MERGED_NUMERIC = ["salary_usd", "salary_local", "years_experience", "remote_ratio",
                  "job_description_length", "benefits_score", "days_to_deadline",
                  "skills_count", "home_country_match", "experience_level_ord",
                  "education_required_ord"]

SUMMARY_COLUMNS = ["salary_usd", "salary_local", "years_experience", "benefits_score"]

# Modelling features.
FEATURE_NUMERIC = ["years_experience", "remote_ratio", "job_description_length", "benefits_score",
                   "skills_count", "days_to_deadline", "home_country_match",
                   "experience_level_ord", "education_required_ord"]
FEATURE_CATEGORICAL = ["experience_level", "employment_type", "company_size", "industry",
                       "company_location", "salary_currency"]
TARGET = "salary_usd"

# Clustering columns.
CLUSTER_COLUMNS = ["salary_usd", "years_experience", "remote_ratio", "benefits_score",
                   "skills_count", "job_description_length"]

# Profiling.
LEVEL_ORDER = ["EN", "MI", "SE", "EX"]
CATEGORY_PROFILE_COLUMNS = ["job_title", "experience_level", "employment_type", "company_size",
                            "industry", "company_location", "salary_currency", "education_required"]

SEED = 42
