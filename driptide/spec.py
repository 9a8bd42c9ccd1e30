"""Clinical rules for identifying and categorizing fluid intake rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps each order category label, exactly as charted, to its output column.
CATEGORY_BY_LABEL = {
    "01-Drips": "drips",
    "02-Fluids (Crystalloids)": "crystalloids",
    "03-IV Fluid Bolus": "bolus",
    "04-Fluids (Colloids)": "colloids",
    "07-Blood Products": "blood_products",
    "12-Parenteral Nutrition": "parenteral_nutrition",
    "14-Oral/Gastric Intake": "oral_gastric_intake",
    "15-Supplements": "supplements",
}


@dataclass(frozen=True)
class IntakeSpec:
    """Configuration for building a timeline from intake rows. Strings are matched exactly.

    Attributes:
        keys: The columns that identify a series. Each series is processed independently.
        amount_unit: The only ``amountuom`` that counts as fluid.
        hourly_unit: The ``rateuom`` assigned to a point dose when it is converted to a rate.
        excluded_label: The order category of fluid given outside intensive care.
        point_dose: The ``ordercategorydescription`` of a dose given all at once.
        spread_minutes: The assumed duration of a point dose.
        category_by_label: The output column for each known order category.
        default_category: The output column for all other order categories.
    """

    keys: tuple[str, ...] = ("subject_id", "hadm_id", "stay_id")
    amount_unit: str = "ml"
    hourly_unit: str = "mL/hour"
    excluded_label: str = "16-Pre Admission/Non-ICU"
    point_dose: str = "Bolus"
    spread_minutes: int = 60
    category_by_label: Mapping[str, str] = field(default_factory=CATEGORY_BY_LABEL.copy)
    default_category: str = "enteral_nutrition"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a series needs at least one key column")
        if self.spread_minutes <= 0:
            raise ValueError("spread_minutes must be positive")

    @property
    def categories(self) -> tuple[str, ...]:
        """The category columns in alphabetical order, as they appear in the output tables."""
        return tuple(sorted({*self.category_by_label.values(), self.default_category}))


DEFAULT_SPEC = IntakeSpec()
SERIES_KEYS = DEFAULT_SPEC.keys
CATEGORIES = DEFAULT_SPEC.categories
