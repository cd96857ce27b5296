"""Generate small edge-case tables dominated by ties, duplicates, nulls, cycles and mistyped JSON.

All data, including the corrupt text, is synthetic. Values are sampled from short lists so that rows
frequently collide on any combination of columns.
"""

import json
import random

from tests.support import at, node, make_scan

DOMAINS = [
    None,
    "",
    "a",
    "A",
    "a ",
    'say "a"',
    "a@b>c",
    "x/y=z",
    "日報",
    "～",
    "🚚",
    "a\\b\n\x01",
]
DOMAINS += [f"flow-{i}" for i in range(40)]
TABLES = [None, "", "T0", *(f"t{i}" for i in range(70))]
NAMES = ["a", "b", "c", "A", "_1", "`a b`", "`it's`"]
EXPRESSIONS = [
    *NAMES,
    *NAMES,
    None,
    "",
    "a AS b",
    "b AS a",
    "CAST(a AS INT) AS c",
    "'a' AS a",
    "f(b, 1.5D) AS b",
]
CONDITIONS = [
    None,
    "",
    "(a > -2.5BD)",
    "(b = 'it\\'s a')",
    "`it's` = 'x' OR c",
    "a = 'open",
    "`open 1",
    "x1 = 1x.2",
]
CONDITIONS += [
    "b = '\"\n\t🚚\\\\' AND é1",
    "c = 'ends in \\",
    "a IN ('" + "🚚" * 990 + "')",
    "a = " + "7" * 1000,
]
TYPES = ["DataSet", "Process", "ghost", "", *(f"type_{i}" for i in range(14))]
ENTITIES = [
    "",
    "lin_spark_data_output@a",
    "lin_spark_data_output@b",
    *(f"e{i}" for i in range(60)),
]
NON_STRING_VALUES = [None, 7, True, ["e1"], {"name": "e1"}]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "[{",
    "{'a': 1}",
    "[1,]",
    "[] x",
    "[],[]",
    "[]]",
    "NaN",
    '["a\nb"]',
    '["\\\'"]',
    "01",
]
NON_OBJECT_JSON = ["null", "7", '"[]"', "true", " [ ] ", "{}", "[7, null, []]"]
CSV_LINES = [
    "074,Audi",
    " a ,b ",
    "",
    "a",
    "a,b,c",
    ",",
    ",b",
    '"a, b","c \\" d"',
    "model,manufacturer",
    "é,audi",
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "plan_captures": self._with_copies([self._capture(i) for i in range(260)]),
            "source_tables": [self._source(name) for name in TABLES[1:30]]
            + [self._source("unread")],
            "flow_owners": [
                {
                    "domain": domain,
                    "team": self.pick([None, "red", "blue"]),
                    "assigned_at": self._time(),
                }
                for domain in DOMAINS[1::2]
            ],
            "typedef_docs": [self._document(i) for i in range(70)],
            "catalog_requests": self._with_copies(
                [self._request(i) for i in range(250)]
            ),
            "delivery_log": self._with_copies([self._attempt(i) for i in range(400)]),
            "car_files": [self._car_file(i) for i in range(12)],
            "car_offers": self._with_copies([self._offer(i) for i in range(60)]),
            "resolved_plans": self._with_copies(
                [self._resolved(i) for i in range(120)]
            ),
            "change_reviews": [
                {
                    "capture_id": capture_id,
                    "reviewed_at": self._time(),
                    "incident": self._flag(),
                }
                for capture_id in range(-5, 300, 2)
            ],
        }

    def plan(self, depth: int = 4) -> list[dict]:
        if depth == 0 or self._rarely():
            return self.pick(
                [
                    make_scan(self.pick(TABLES), *self._some(NAMES + [None], 5)),
                    make_scan(None, "a", "b"),
                    node("LocalRelation", columns=self.pick([None, ["a AS b", "c"]])),
                    node(
                        self.pick(["Range", "Filter", "Union", "project"]),
                        columns=["a"],
                        condition="a",
                    ),
                ]
            )
        kind = self.pick(["Project", "Filter", "Union"] * 3 + ["Join"])
        n_children = (
            self.pick([2, 2, 3]) if kind in ("Union", "Join") or self._rarely() else 1
        )
        fields_by_kind = {
            "Project": {
                "columns": None if self._rarely() else self._some(EXPRESSIONS, 5)
            },
            "Filter": {"condition": self.pick(CONDITIONS)},
            "Union": {"by_name": self._flag(), "allow_missing": self._flag()},
        }
        return node(
            kind,
            *(self.plan(depth - 1) for _ in range(n_children)),
            **fields_by_kind.get(kind, {}),
        )

    def _rarely(self) -> bool:
        return self._random.random() < 0.12

    def _flag(self) -> bool | None:
        return self.pick([None, True, False])

    def _some(self, values: list, max_size: int) -> list:
        return self._random.choices(values, k=self._random.randint(0, max_size))

    def _time(self):
        return at(
            days=self.pick([8, 15, 21]),
            minutes=self.pick([0, 10, 20, 60, 130, 190]),
            microseconds=self.pick([0, 0, 1, -1, 999_999]),
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows, len(rows))

    def _spoil(self, value):
        """Recursively corrupt ``value`` by occasionally dropping a key or substituting a value of another type."""
        if self._random.random() < 0.03:
            return self.pick([*NON_STRING_VALUES, "true"])
        if isinstance(value, dict):
            return {
                key: self._spoil(item)
                for key, item in value.items()
                if self._random.random() > 0.02
            }
        return (
            [self._spoil(item) for item in value] if isinstance(value, list) else value
        )

    def _json(self, value) -> str | None:
        if self._rarely():
            return self.pick(MALFORMED_JSON + NON_OBJECT_JSON)
        return json.dumps(
            self._spoil(value),
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([True, False]),
        )

    def _capture(self, index: int) -> dict:
        leaf = {"kind": "Range", "num_children": 0}
        parent = {"kind": "Sort", "num_children": 1}
        malformed_plans = [
            None,
            [],
            [None],
            [leaf, parent],
            [parent],
            [leaf, leaf],
            [leaf | {"kind": None}],
        ]
        malformed_plans += [
            [leaf | {"num_children": count}, leaf] for count in (None, -1, 2**31 - 1)
        ]
        shared_plan = node("Filter", make_scan("t1", "a"), condition="a")
        return {
            "capture_id": index - 5,
            "domain": self.pick(DOMAINS + ["a"] * 20),
            "captured_at": self._time(),
            "received_at": self._time(),
            "target": self.pick(TABLES),
            "nodes": (
                self.pick(malformed_plans)
                if self._rarely()
                else self.pick([shared_plan, self.plan(), self.plan()])
            ),
        }

    def _resolved(self, index: int) -> dict:
        def make_ref() -> int | None:
            return (
                self.pick([None, -1, 7])
                if self._random.random() < 0.05
                else self.pick([0, 0, 1, 1, 2])
            )

        def make_output() -> dict | None:
            refs = (
                self.pick([None, []])
                if self._rarely()
                else [make_ref() for _ in range(self.pick([1, 1, 2]))]
            )
            output = {
                "name": self.pick([None, "", *"aabbcd"]),
                "expression": self.pick([None, None, "f"]),
                "refs": refs,
            }
            return None if self._random.random() < 0.03 else output

        def make_plan(depth: int) -> list[dict]:
            kind = self.pick(
                ["Project", "Join", "Join"]
                if depth
                else ["LogicalRelation"] * 5 + ["Range"]
            )
            join_key = {
                "left_ref": make_ref(),
                "right_ref": self.pick([2, 3, 4, make_ref()]),
            }
            return node(
                kind,
                *(
                    make_plan(depth - 1)
                    for _ in range({"Project": 1, "Join": 2}.get(kind, 0))
                ),
                source=self.pick(TABLES[:45]),
                outputs=(
                    self.pick([None, []])
                    if self._random.random() < 0.04
                    else [make_output() for _ in range(3)]
                ),
                uses=[make_ref()] if self._rarely() else self.pick([None, []]),
                join_keys=self.pick([None, [join_key], [None, join_key, join_key]]),
            )

        row = self._capture(index)
        return row | {
            "target": self.pick(TABLES[:60]),
            "nodes": [] if self._rarely() else make_plan(self.pick([0, 1, 2])),
        }

    def _source(self, name: str) -> dict:
        columns = None if self._rarely() else self._some(NAMES + [None, ""], 6)
        return {
            "source_name": name,
            "restricted": self.pick([None, False, False, True]),
            "column_names": columns,
        }

    def _document(self, doc_id: int) -> dict:
        def make_entity_def(type_index: int) -> dict:
            attributes = [
                {
                    "name": name,
                    "typeName": self.pick([None, "string", "int"]),
                    "isOptional": self._flag(),
                }
                for name in self._some(["inputs", "outputs", "columns", "Name", ""], 3)
            ]
            supertypes = self._some(
                TYPES if self._rarely() else TYPES[:2] + TYPES[3:type_index], 2
            )
            return {
                "name": TYPES[type_index],
                "superTypes": supertypes,
                "attributeDefs": attributes,
            }

        def make_typedefs() -> dict:
            end_def = {
                "type": "type_1",
                "name": "end",
                "isContainer": self._flag(),
                "cardinality": "SET",
            }
            rel_def = {
                "name": "link",
                "relationshipCategory": "AGGREGATION",
                "endDef1": end_def,
                "endDef2": end_def,
            }
            entity_defs = [
                make_entity_def(type_index)
                for type_index in self._some([1, *range(3, len(TYPES))], 2)
            ]
            return {
                "entityDefs": entity_defs,
                "relationshipDefs": self._some([rel_def], 1),
                "superTypes": ["x"],
            }

        body = self._json([make_typedefs() for _ in self._some([0], 3)])
        return {
            "doc_id": doc_id,
            "submitted_at": self._time(),
            "team": self.pick([None, "red"]),
            "body": body,
        }

    def _request(self, request_id: int) -> dict:
        def make_entity_ref(names: list[str] = ENTITIES) -> dict:
            return {"uniqueAttributes": {"qualifiedName": self.pick(names)}}

        attributes = {
            "qualifiedName": self.pick(ENTITIES),
            self.pick(["name", "Name"]): "shown",
            "condition": self.pick(CONDITIONS),
            "columns": self._some(NAMES, 2),
            **{
                key: [make_entity_ref() for _ in self._some([0], 2)]
                for key in ("inputs", "outputs")
            },
            "relatedEntities": [make_entity_ref()],
        }
        bodies = {
            "entity": {
                "entity": {"typeName": self.pick(TYPES), "attributes": attributes}
            },
            "relationship": {
                "typeName": self.pick(["lin_x_lin", "lin_x_lin", "link"]),
                "end1": make_entity_ref(),
                "end2": make_entity_ref(ENTITIES[:12]),
            },
        }
        endpoint = self.pick(
            [
                "entity",
                "entity",
                "entity",
                "relationship",
                "relationship",
                "types/typedefs",
            ]
        )
        return {
            "request_id": request_id,
            "run_id": self._random.randrange(25),
            "domain": self.pick(DOMAINS),
            "phase": self._random.randrange(5),
            "seq": self._random.randrange(3),
            "endpoint": endpoint,
            "queued_at": self._time(),
            "body": self._json(bodies.get(endpoint, bodies["entity"])),
        }

    def _attempt(self, delivery_id: int) -> dict:
        responses = [
            None,
            "",
            "<html>",
            '{"errorCode":"E1"}',
            '{"errorCode":7}',
            '{"errorCode":"E2"} x',
            "[]",
        ]
        return {
            "delivery_id": delivery_id,
            "request_id": self._random.randrange(20, 280),
            "run_id": self._random.randrange(25),
            "domain": self.pick(DOMAINS[:8]),
            "phase": self._random.randrange(5),
            "endpoint": self.pick(["entity", "relationship"]),
            "attempt": 1,
            "sent_at": self._time(),
            "latency_ms": self.pick([None, 0, 1, 999, 600_000]),
            "status": self.pick(
                [None, None, 500, 503, 503, 199, 200, 299, 400, 409, 429]
            ),
            "response": self.pick(responses),
        }

    def _car_file(self, file_id: int) -> dict:
        text = self.pick(["\n", "\r\n"]).join(
            ["model,manufacturer", *self._some(CSV_LINES, 12)]
        )
        return {
            "file_id": file_id,
            "file_name": "cars.csv",
            "csv_text": {0: None, 1: ""}.get(file_id, text),
        }

    def _offer(self, offer_id: int) -> dict:
        texts = [
            None,
            "",
            " ",
            "Quorvane",
            "Quorvane ",
            "QUORVANE",
            'a,"b"\\\n\r\t\x00🚚 ',
            "null",
        ]
        return {
            "offer_id": offer_id,
            "manufacturer": self.pick(texts),
            "model": self.pick(texts),
            "age_years": self.pick([None, 18, 19, 30]),
            "price": self.pick([None, -1, 3000, 3001, 2**62]),
        }
