"""Small landing tables that cover the edge cases the schemas allow.

All rows, including the deliberately corrupted timestamps and payloads, are synthetic. Timestamps are
coarse-grained so that ties and exact boundary values are common, and one hot asset produces a third of all rows.
"""

import json
import math
import random
from datetime import date, timedelta, timezone

from tests.support import utc

START = utc("2024-02-12")
LONG_ID, LONG_NAME = "x" * 64, "n" * 101

SITES = {
    "s1": "Nord",
    "s2": "Nord",
    "s3": None,
    "": "Île",
    "long-name": "Süd",
    "empty-site": "r" * 51,
}
BUILDINGS = {
    "b1": "s1",
    "b2": "s1",
    "s2": "s2",
    "b3": "s3",
    "b4": "long-name",
    "lost": "ghost",
    "loose": None,
    "": "",
}
ASSETS = {
    **dict.fromkeys(("hot", "a1", "A1", "a1 ", "～", "\U0001f527"), "b1"),
    **{
        "a2": "b2",
        "s2": "s2",
        "a3": "s2",
        "a4": "b4",
        "a5": "lost",
        "a6": None,
        "a7": "loose",
        "": "",
        LONG_ID: "b3",
    },
    "mute": "b2",
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "clock unset",
        "1709626500",
        "2024-03-01",
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
    ),
    *(
        "2024-03-01T10:00:60",
        "2024-03-01t10:00:00",
        "2024-03-01T10:00:00.1234567Z",
        "2024-03-01T10:00:00Z\n",
    ),
]
EXTREME_TIMESTAMPS = [
    "1969-12-31T23:59:59.999999Z",
    "2000-01-01 00:00:00",
    "2036-02-07T06:28:16+01:00",
]
EDGE_CASE_MEASURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.004,
    -10.0,
    50.0,
    21.005,
    -145.0,
    999.995,
    1000.0,
    2e11,
]
INVALID_MODES = [None, "", "FAULT", "Idle ", "Manual override at the local panel"]
MESSAGES = ["leak", "hot", "noisy", "", 'Lüfter\n"E7"', None]


def generate_edge_case_tables(seed=7):
    """Generate rows for all twelve landing tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        **generator.registers(),
        "readings": generator.readings(),
        "device_events": generator.with_copies(generator.events()),
        "asset_metadata": generator.with_copies(generator.descriptions()),
        "telemetry_messages": generator.as_messages(generator.readings()[::5]),
        "event_messages": generator.as_messages(generator.events()[:250]),
        "metadata_messages": generator.as_messages(generator.descriptions()),
        "site_updates": generator.edits(
            "site_id",
            SITES,
            site_name=["Works", LONG_NAME],
            region_name=["Nord", "r" * 51],
        ),
        "building_updates": generator.edits(
            "building_id",
            BUILDINGS,
            site_id=["s1", "S1"],
            building_name=["Hall", LONG_NAME],
            floors=[3, -1],
        ),
        "maintenance_log": generator.with_copies(generator.work_orders()),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_rate=0.06):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def asset(self):
        return (
            "hot"
            if self.random() < 1 / 3
            else self.choice([*list(ASSETS)[1:-1], "ghost", None])
        )

    def spelled(self, timestamp):
        tz = timezone(timedelta(minutes=self.choice([0, 330, -210, -30])))
        naive = timestamp.replace(tzinfo=None)
        iso_strings = [
            timestamp.astimezone(tz).isoformat(),
            f"{naive.isoformat()}Z",
            f" {naive.isoformat(' ')}  ",
        ]
        return self.mostly(
            self.choice(iso_strings), INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS, 0.04
        )

    def arrival(self, timestamp):
        delay = self.mostly(10, [0, -300, -301, 3600, 3601, 7200, 7201, 9 * 86400], 0.2)
        return min(timestamp + timedelta(seconds=delay), utc("2024-03-17 23:59:50"))

    def numbered(self, id_column, rows):
        return [
            row | {id_column: row_id}
            for row, row_id in zip(
                rows, self.sample(range(10**6), len(rows)), strict=True
            )
        ]

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def registers(self):
        def sample_created_at():
            return self.mostly(utc("2023-01-01"), [None], 0.3)

        return {
            "sites": [
                {
                    "site_id": site_id,
                    "site_name": LONG_NAME if site_id == "long-name" else "Works",
                    "region_name": region,
                    "created_at": sample_created_at(),
                }
                for site_id, region in SITES.items()
            ],
            "buildings": [
                {
                    "building_id": building_id,
                    "site_id": site_id,
                    "building_name": "Hall",
                    "floors": 3,
                    "created_at": sample_created_at(),
                }
                for building_id, site_id in BUILDINGS.items()
            ],
            "assets": [
                {
                    "asset_id": asset_id,
                    "building_id": building_id,
                    "asset_name": "Unit",
                    "asset_type": self.choice(["Pump", "Pump", "Fan", None]),
                    "manufacturer": self.choice(["Acme", "ACME", None]),
                    "installation_date": self.choice(
                        [date(2020, 1, 31), date(2021, 6, 1), None]
                    ),
                    "created_at": sample_created_at(),
                }
                for asset_id, building_id in ASSETS.items()
            ],
        }

    def readings(self):
        rows = []
        for _ in range(170):
            asset_id = self.asset()
            timestamp = START + timedelta(hours=self.randrange(35 * 24))
            building_id = ASSETS.get(asset_id)
            mode, temperature = "Normal", 20.5
            for _ in range(self.randrange(1, 25)):
                timestamp += timedelta(
                    minutes=self.choice([0, 5, 15, 15, 45, 60, 60, 360, 420, 480, 1440])
                )
                mode = self.mostly(
                    mode, ["Normal", "Normal", "Idle", "Maintenance", "Fault"], 0.3
                )
                temperature = self.mostly(
                    temperature, [round(self.uniform(15, 30), 3)], 0.2
                )
                watts = self.randrange(40, 100) * (
                    10 if asset_id == "a1" and timestamp > utc("2024-03-05") else 5
                )
                rows.append(
                    {
                        "timestamp_text": self.spelled(
                            timestamp + timedelta(microseconds=self.mostly(0, [1, -1]))
                        ),
                        "site_id": self.mostly(
                            BUILDINGS.get(building_id) or "s3",
                            [None, "", "S1", LONG_ID, "s2"],
                        ),
                        "building_id": self.mostly(
                            building_id, [None, "b2", "nowhere"]
                        ),
                        "asset_id": asset_id,
                        "sensor_id": self.mostly("p1", ["p2", None]),
                        "temperature": self.mostly(temperature, EDGE_CASE_MEASURES),
                        "humidity": self.mostly(55.125, [*EDGE_CASE_MEASURES, 100.0]),
                        "pressure": self.mostly(
                            1013.25, [*EDGE_CASE_MEASURES, 9999.995], 0.02
                        ),
                        "vibration": self.mostly(
                            round(self.uniform(1, 2), 3),
                            [None, math.nan, math.inf, 9.0, 0.0],
                        ),
                        "power_consumption": self.mostly(
                            float(watts), [*EDGE_CASE_MEASURES[:-1], 0.0, 99999999.995]
                        ),
                        "operating_mode": self.mostly(mode, INVALID_MODES),
                        "ingestion_timestamp": self.arrival(timestamp),
                    }
                )
        return self.numbered("telemetry_id", self.with_copies(rows))

    def events(self):
        rows = []
        outages = [START + timedelta(hours=self.randrange(35 * 24)) for _ in range(12)]
        for _ in range(190):
            asset_id = self.asset()
            timestamp = self.mostly(
                START + timedelta(hours=self.randrange(35 * 24)), outages, 0.3
            )
            for _ in range(self.randrange(1, 9)):
                timestamp += timedelta(
                    minutes=self.mostly(self.choice([0, 5, 10]), [15, 360, 1440], 0.15)
                )
                rows.append(
                    {
                        "event_id": self.mostly(
                            f"e{len(rows)}",
                            [None, "", LONG_ID, f"e{self.randrange(800)}"],
                            0.15,
                        ),
                        "timestamp_text": self.spelled(timestamp),
                        "asset_id": asset_id,
                        "event_type": self.mostly(
                            self.choice(["Warning", "Alarm", "Fault", "Fault"]),
                            [None, LONG_ID],
                        ),
                        "severity": self.mostly(
                            self.choice(["Low", "High"]), [None, "high", "s" * 21]
                        ),
                        "message": self.mostly(
                            self.choice(MESSAGES), ["dump " * 8000], 0.003
                        ),
                        "ingestion_timestamp": self.arrival(timestamp),
                    }
                )
        return self.numbered("record_id", self.with_copies(rows))

    def descriptions(self):
        rows = [
            {
                "asset_id": self.asset(),
                "asset_name": self.mostly("Unit", [None, LONG_NAME]),
                "asset_type": self.mostly("Pump", ["Fan", None, LONG_ID], 0.25),
                "manufacturer": self.mostly("Acme", ["ACME", None]),
                "installation_date": self.mostly(
                    "2020-01-31", [" 2020-01-31 ", "2021-02-30", "2020-1-3", None], 0.3
                ),
                "site_id": self.mostly("s1", [None, LONG_ID]),
                "ingestion_timestamp": START + timedelta(hours=10 * self.randrange(84)),
            }
            for _ in range(150)
        ]
        return self.numbered("record_id", rows)

    def edits(self, key_column, existing_keys, **values_by_column):
        rows = [
            {
                key_column: self.choice([*existing_keys, "new", None, LONG_ID]),
                **{
                    column: self.choice([values[0], *values, None])
                    for column, values in values_by_column.items()
                },
                "updated_at": self.choice([None, utc("2024-03-01"), utc("2024-03-02")]),
            }
            for _ in range(40)
        ]
        return self.with_copies(self.numbered("update_id", rows))

    def work_orders(self):
        rows = []
        for _ in range(400):
            failed_at = START + timedelta(hours=self.randrange(35 * 24))
            repaired_at = failed_at + timedelta(
                hours=self.choice([-1, 0, 1, 2.5, 9, 50])
            )
            rows.append(
                {
                    "asset_id": self.asset(),
                    "cause": self.mostly(
                        "Wear",
                        ["Supply", "NothingFound", " wear ", "", "Ungeklärt", None],
                        0.4,
                    ),
                    "component": self.mostly("Drive", ["Seals", "", None], 0.4),
                    "failed_at": self.mostly(failed_at, [None]),
                    "repaired_at": self.mostly(repaired_at, [None]),
                }
            )
        return self.numbered("work_order_id", self.with_copies(rows))

    def as_messages(self, rows):
        messages = []
        for row in rows:
            fields = {
                self.mostly(
                    name.removesuffix("_text"), [name.upper()], 0.01
                ): self.json_value(value)
                for name, value in row.items()
                if name not in ("telemetry_id", "record_id", "ingestion_timestamp")
            }
            fields |= self.mostly(
                {}, [{"link": {"asset_id": "inner"}}, {"tags": [1]}, {"asset_id": 17}]
            )
            payload = json.dumps(
                fields, indent=self.mostly(None, [1]), ensure_ascii=self.random() < 0.5
            )
            invalid_payloads = [
                None,
                "",
                "{}",
                "null",
                "17",
                "restarting",
                payload[:-9],
                f"[{payload}]",
                f"{payload} x",
                payload + payload,
            ]
            ingested_at = utc("2024-03-18") + timedelta(hours=6 * self.randrange(28))
            messages.append(
                {
                    "payload": self.mostly(payload, invalid_payloads, 0.12),
                    "ingestion_timestamp": ingested_at,
                }
            )
        return self.numbered("message_id", messages)

    def json_value(self, value):
        if not isinstance(value, float):
            return value
        return (
            self.mostly(value, [str(value), True, 7]) if math.isfinite(value) else "NaN"
        )
