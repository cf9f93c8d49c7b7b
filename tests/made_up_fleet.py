"""Synthetic test data for a small fleet, with known patterns for the models to detect.

Assets differ in size and follow one of four schedules. Each fails roughly every nine days: vibration
doubles over three days, followed by a fault, a repair and a return to baseline. Some rows are deliberately corrupted.
"""

import math
import random
from datetime import timedelta

from meterhouse.periods import AS_OF, REPORTING_PERIOD
from meterhouse.schemas import MEASURES
from tests.support import event, make_reading

SCHEDULES = [range(24), range(8, 18), range(0, 8), range(16, 24)]
# Power factor, vibration factor and temperature offset for each mode, relative to normal operation.
MODES = {
    "Normal": (1, 1, 0),
    "Idle": (0.3, 0.5, -1),
    "Fault": (1.2, 3, 8),
    "Maintenance": (0.05, 0.1, -2),
}
WEAR_HOURS, FAULT_HOURS, REPAIR_HOURS = 72, 3, 3


def generate_synthetic_fleet(num_assets=16):
    """Generate rows for the readings, device_events and assets tables, keyed by table name."""
    rng, readings, events = random.Random(3), [], []
    for asset_index in range(num_assets):
        ids = {"asset_id": f"unit-{asset_index}", "site_id": f"site-{asset_index % 4}"}
        base_power = rng.uniform(100, 700)
        base_vibration = rng.uniform(0.5, 3)
        hours_to_failure = rng.randrange(100, 300)
        for hour in range(REPORTING_PERIOD // timedelta(hours=1)):
            timestamp = AS_OF - REPORTING_PERIOD + timedelta(hours=hour)
            hours_to_failure = (
                hours_to_failure - 1
                if hours_to_failure > 1 - FAULT_HOURS - REPAIR_HOURS
                else rng.randrange(150, 300)
            )
            mode = _get_operating_mode(
                hours_to_failure, timestamp.hour in SCHEDULES[asset_index % 4]
            )
            wear_factor = (
                2 - hours_to_failure / WEAR_HOURS
                if 0 < hours_to_failure < WEAR_HOURS
                else 1
            )
            power_factor, vibration_factor, temperature_offset = MODES[mode]
            row = make_reading(
                timestamp.isoformat(),
                power_consumption=base_power * power_factor * rng.gauss(1, 0.04),
                vibration=base_vibration
                * vibration_factor
                * wear_factor
                * rng.gauss(1, 0.05),
                temperature=rng.gauss(21 + temperature_offset, 1),
                operating_mode=mode,
                ingestion_timestamp=timestamp,
                **ids,
            )
            readings.append(row | _random_corruption(rng))
            if hours_to_failure == 0:
                events.append(
                    event(
                        timestamp.isoformat(),
                        asset_id=ids["asset_id"],
                        ingestion_timestamp=timestamp,
                    )
                )
    assets = [{"asset_id": f"unit-{asset_index}"} for asset_index in range(num_assets)]
    return {
        "readings": readings,
        "device_events": events + events[::5] + [event("unset")],
        "assets": assets,
    }


def _get_operating_mode(hours_to_failure, is_scheduled):
    if hours_to_failure > 0:
        return "Normal" if is_scheduled else "Idle"
    return "Fault" if hours_to_failure > -FAULT_HOURS else "Maintenance"


def _random_corruption(rng):
    invalid_measure = {
        rng.choice(MEASURES): rng.choice([None, math.nan, math.inf, -999.0])
    }
    corruptions = [
        invalid_measure,
        invalid_measure,
        {"operating_mode": "??"},
        {"timestamp_text": "unset"},
        {"asset_id": "stranger"},
    ]
    return rng.choice(corruptions) if rng.random() < 0.02 else {}
