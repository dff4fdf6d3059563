"""Rule-driven 0/1 flags.

Rules are plain data so callers can swap them; the defaults are the
published definitions of the sector report and the job feature table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.columns import absent, flag

# Exact-match flags on classifieds snapshots: flag -> (column, accepted values).
AD_CATEGORY_RULES: dict[str, tuple[str, list[str]]] = {
    "bachelor_degree": ("educationlevel", ["Bachelors Degree", "Masters Degree", "PhD"]),
    "fulltime": ("type", ["Full-time"]),
    "exp_management": ("experiencelevel",
                       ["Management", "Executive/Director", "Senior Executive (President, CEO)"]),
    "exp_entrylevel": ("experiencelevel", ["Entry level"]),
}

# Exact-match career-level flags on job-board snapshots.
CAREER_RULES: dict[str, tuple[str, list[str]]] = {
    "career_manager": ("career_level", ["Manager", "Senior Management (e.g. VP, CEO)"]),
    "career_entry": ("career_level", ["Entry Level", "Student"]),
}


def category_flags(rules: dict[str, tuple[str, list[str]]]) -> list[Column]:
    """One exact, case-sensitive membership flag per rule; NULL gives 0."""
    return [flag(F.col(col).isin(values)).alias(name) for name, (col, values) in rules.items()]


def _contains(col: str, needle: str) -> Column:
    return ~absent(col) & F.col(col).contains(needle)


def _any_item(col: str, pred) -> Column:
    return F.coalesce(F.exists(F.col(col), pred), F.lit(False))


def job_text_flags() -> list[Column]:
    """Substring and presence flags of a job-board snapshot.

    A value is absent when NULL or the literal 'NA'.  Tests are
    case-sensitive except the degree mention in the requirements.
    """
    return [
        flag(_contains("company", "Confidential Company")).alias("no_company_identity"),
        flag(_contains("job_type", "Full Time")).alias("fulltime"),
        flag(_contains("job_type", "Part Time")).alias("parttime"),
        flag(_contains("job_type", "Contract")).alias("contract"),
        flag(~absent("education_level")
             & ~F.col("education_level").contains("Some Schooling at least")).alias("min_bachelors"),
        flag(_contains("gender", "Females")).alias("gender_female"),
        flag(_contains("gender", "Males")).alias("gender_male"),
        flag(~absent("travel_frequency")).alias("some_travel"),
        flag(_any_item("languages", lambda x: x.contains("English"))).alias("language_english"),
        flag(_any_item("languages", lambda x: x.contains("Arabic"))).alias("language_arabic"),
        flag(_any_item("requirements",
                       lambda x: F.lower(x).contains("bachelor"))).alias("requirement_bachelor"),
    ]
