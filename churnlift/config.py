"""Default parameters of the member churn and outreach model."""

from __future__ import annotations

# Observation cutoff: the instant treated as "now"; behaviour before it counts.
CUTOFF = "2025-07-15 00:00:00"

# A member is "active late" when the last event is at most this many whole days old.
ACTIVE_LATE_DAYS = 3

# Days-since value given to members with no event before the cutoff.
NO_EVENT_DAYS = 999

# Severity of a claim by ICD-10 category letter; any other category scores 1.
SEVERITY_BY_CATEGORY = {"C": 3, "E": 3, "I": 3, "M": 2, "K": 2, "J": 1, "H": 1, "Z": 0}
DEFAULT_SEVERITY = 1

# Category given to a claim whose ICD code is missing.
NULL_CATEGORY = "N"

# The concept anchors that page texts are scored against, in feature order.
ANCHORS = ("risk", "medical", "fitness", "lifestyle")

# Number of persona components taken from each member's top-page vector.
PERSONA_COMPONENTS = 3

# Columns never used as model features even when numeric.
NON_FEATURE_COLUMNS = ("member_id", "churn", "outreach", "icd_code", "rank", "url", "title")

# Default churn forest: 200 trees, depth at most 5, balanced class weights, seed 42.
FOREST_DEFAULTS = {
    "num_trees": 200,
    "max_depth": 5,
    "min_leaf": 1,
    "max_features": "sqrt",
    "class_weight": "balanced",
    "seed": 42,
}

# Outreach economics: value of a saved member and cost per call in the main list.
CUSTOMER_VALUE = 100.0
CALL_COST = 5.0
# Call-cost scenarios of the sensitivity table.
COST_SCENARIOS = (0.0, 1.0, 5.0, 10.0, 20.0)

# Uplift beyond which a member counts as persuadable, and below whose negative a sleeping dog.
SEGMENT_MARGIN = 0.05

# A member counts as new for this many days after signup.
NEW_MEMBER_DAYS = 180

# Diagnosis codes whose members form the priority cohorts.
PRIORITY_CODES = ("E11.9", "I10", "Z71.3")
