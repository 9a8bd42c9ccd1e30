"""A small synthetic dataset dense in the data quality problems found in real clinical records.

Timestamps fall on a coarse grid around day, week and month boundaries and DST transitions, so
interval bounds often coincide. The data includes nulls in any column, negative and non-finite
numbers, duplicate rows, and key skew: one stay holds a third of the rows.
"""

import math
from datetime import datetime, timedelta
from random import Random

from driptide.sources.schemas import EVENT_COLUMNS
from driptide.spec import CATEGORY_BY_LABEL, DEFAULT_SPEC
from tests.rows import IV_BOLUS

_ARRIVALS = [
    datetime(2024, 3, 9, 20),
    datetime(2024, 5, 31, 7),
    datetime(2024, 6, 29, 19),
    datetime(2024, 9, 29, 12),
    datetime(2024, 11, 2, 23),
    datetime(2024, 11, 30, 0),
    datetime(1969, 12, 31, 4),
]
_N_STAYS = 30
_ITEM_GROUPS = [
    "Crystalloid",
    "Oral",
    "Vasopressor",
    None,
    "Mean pressure",
    "Lactate",
    "Urine",
]
_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    events = generator.repeated([generator.intake() for _ in range(1500)])
    return {
        "inputevents": events,
        "input_corrections": generator.repeated(
            [generator.change(n, events) for n in range(200)]
        ),
        "input_export_lines": [generator.export_line(n) for n in range(300)],
        "outputevents": generator.repeated([generator.output() for _ in range(400)]),
        "chartevents": generator.repeated([generator.reading() for _ in range(1500)]),
        "icustays": [
            generator.stay(stay_id) for stay_id in range(_N_STAYS + 2) if stay_id != 5
        ],
        "transfers": [generator.transfer(n) for n in range(80)],
        "admissions": [generator.admission(n) for n in range(1, _N_STAYS)],
        "patients": [
            {"subject_id": n, "age_years": generator.rarely(30 + n, None)}
            for n in range(12)
        ],
        "d_items": [generator.item(n, group) for n, group in enumerate(_ITEM_GROUPS)],
    }


class _RecordGenerator(Random):
    def rarely(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def with_nulls(self, row: dict, chance=0.02) -> dict:
        return {
            name: self.rarely(value, None, chance=chance) for name, value in row.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def any_stay(self) -> int:
        return self.rarely(self.randrange(_N_STAYS), 0, chance=1 / 3)

    def ids(self, stay_id: int) -> dict:
        return {
            "subject_id": stay_id // 2,
            "hadm_id": stay_id * 3 // 4,
            "stay_id": stay_id,
        }

    def time(self, stay_id: int, hours: int = 60) -> datetime:
        base_time = _ARRIVALS[stay_id % len(_ARRIVALS)] + timedelta(
            hours=self.randrange(-3, hours)
        )
        jitter = [timedelta(seconds=s) for s in (-1e-6, 1e-6, 30, 60, 1800, 86400 * 16)]
        return base_time + self.rarely(timedelta(), *jitter, chance=0.25)

    def number(self, stay_id: int, *typical_values: float) -> float:
        value = self.rarely(
            self.choice(typical_values), 0.0, -40.0, 0.1, 0.2, chance=0.15
        )
        return self.rarely(value, *_NON_FINITE_VALUES) if stay_id in (3, 4) else value

    def intake(self) -> dict:
        stay_id = self.any_stay()
        start = self.time(stay_id)
        hours = self.rarely(self.choice([0.5, 1, 1, 2, 4]), 0, -2, 0.005, 24, 24 * 15)
        labels = [*CATEGORY_BY_LABEL, IV_BOLUS, IV_BOLUS, "21-Tube Feeding"]
        edge_case_labels = [
            DEFAULT_SPEC.excluded_label,
            "01-DRIPS ",
            "03–IV Fluid Bolus",
            'Flush, "a"',
            "",
        ]
        row = {
            **self.ids(stay_id),
            "starttime": start,
            "endtime": start + timedelta(hours=hours),
            "itemid": self.choice([0, 0, 1, 2, 3, 90, 91, 92]),
            "amount": self.number(stay_id, 100.0, 250.0, 500.0),
            "amountuom": self.rarely(
                "ml", "mL", "L", " ml ", "mg", "mg", "mmol", chance=0.25
            ),
            "rate": self.number(stay_id, 10.0, 125.0, 250.0, 500.0),
            "rateuom": self.rarely(
                "mL/hour", "ml/hour", " ML/min", "mL/kg/hour", "mg/hour"
            ),
            "ordercategoryname": self.rarely(self.choice(labels), *edge_case_labels),
            "ordercategorydescription": self.choice(
                ["Continuous", "Push", "Bolus", "bolus"]
            ),
            "orderid": self.randrange(1200),
            "prev_orderid": self.choice([self.randrange(1200), None]),
            "storetime": self.time(stay_id),
            "patientweight": self.number(stay_id, 80.0),
        }
        return self.with_nulls(row)

    def change(self, change_id: int, events: list[dict]) -> dict:
        target = self.rarely(self.choice(events[:120]), self.intake())
        return self.intake() | {
            "change_id": change_id,
            "changed_at": self.rarely(self.time(0), None),
            "change_type": self.rarely(
                "upsert", "delete", "delete", "review", None, chance=0.5
            ),
            "orderid": target["orderid"],
            "itemid": target["itemid"],
        }

    def export_line(self, index: int) -> dict:
        row = self.intake()
        fields = ["" if row[name] is None else str(row[name]) for name in EVENT_COLUMNS]
        fields = [
            self.rarely(f, '"' + f.replace('"', '""') + '"', chance=0.3) for f in fields
        ]
        # Intentionally malformed test values.
        bad_values = [
            "n/a",
            " 7",
            "1.0",
            '"12,5"',
            "2024-02-30 08:00:00",
            "2024-01-01",
            "1e999",
            'a"b',
        ]
        line = ",".join(
            self.rarely(field, *bad_values, chance=0.02) for field in fields
        )
        bad_lines = [
            None,
            "",
            ",".join(EVENT_COLUMNS),
            line[:30],
            line + ",x",
            line + "\n",
        ]
        raw_line = self.rarely(line, *bad_lines)
        return {
            "line_id": index * 7,
            "file_name": f"_part {index % 3}.csv",
            "raw_line": raw_line,
        }

    def charted(self, stay_id: int, **values) -> dict:
        timestamps = {"charttime": self.time(stay_id), "storetime": self.time(stay_id)}
        return self.with_nulls(self.ids(stay_id) | timestamps | values)

    def output(self) -> dict:
        stay_id = self.any_stay()
        item_id = self.rarely(6, 80)
        volume = self.number(stay_id, 12.5, 25.0, 100.0, 3000.0)
        return self.charted(
            stay_id, itemid=item_id, volume=volume, volumeuom=self.rarely("ml", "L")
        )

    def reading(self) -> dict:
        stay_id = self.any_stay()
        value = self.number(stay_id, 2.0, 20.0, 60.0, 66.0, 200.0, 999.0)
        return self.charted(
            stay_id, itemid=self.choice([4, 4, 4, 5, 6, 93]), valuenum=value
        )

    def stay(self, stay_id: int) -> dict:
        intime = self.time(stay_id, hours=4)
        details = {
            "first_careunit": self.choice(
                ["Medical", "Medical", "Step-down Süd", "unknown"]
            ),
            "intime": intime,
            "outtime": intime
            + timedelta(hours=self.choice([-1, 0, 23.995, 24, 48, 72, 500])),
            "weight_kg": self.rarely(
                self.choice([25.0, 50.0]), 0.0, *_NON_FINITE_VALUES, chance=0.2
            ),
        }
        return self.ids(stay_id) | self.with_nulls(details, chance=0.1)

    def transfer(self, transfer_id: int) -> dict:
        stay_id = self.any_stay()
        details = {
            "careunit": self.choice(["Medical", "Cardiac"]),
            "intime": self.time(stay_id, 20),
        }
        return {"transfer_id": transfer_id, "stay_id": stay_id} | self.with_nulls(
            details, chance=0.15
        )

    def admission(self, hadm_id: int) -> dict:
        return {
            "hadm_id": hadm_id,
            "subject_id": hadm_id * 2 // 3,
            "admittime": self.time(hadm_id),
            "admission_type": self.choice(["Emergency", "Emergency", "Planned", None]),
            "hospital_expire_flag": self.rarely(self.choice([0, 1]), None, 2),
        }

    def item(self, item_id: int, group: str | None) -> dict:
        water = ("water_ml", 0.5)
        sodium = ("sodium_mmol", 0.154)
        ingredients = [
            [water, sodium, water],
            [water, (None, 1.0), ("protein_g", None), None],
            [],
        ]
        return {
            "itemid": item_id,
            "item_label": f"Item {item_id // 2}",
            "linksto": "inputevents" if item_id < 4 else "chartevents",
            "item_group": group,
            "max_rate": [250.0, None, 125.0][item_id % 3],
            "ingredients": ingredients[item_id] if item_id < len(ingredients) else None,
        }
