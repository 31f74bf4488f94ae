"""Random synthetic builds, live items and folders, with duplicate tags, malformed lines and invalid folder trees."""

import random
from datetime import datetime

from tests.brute_force.publishing import compute_fingerprint

_PATHS = [
    "tables/A.tmdl",
    "tables/A/b.tmdl",
    "tables.txt",
    "entities/A.tmdl",
    "entities/Ä.tmdl",
    "entityRelationships.tmdl",
]
_HEADERS = [
    *[
        "table A",
        "table 'A'",
        "\tcolumn 'it''s'",
        "\tcolumn x = 1",
        "\tcolumn y",
        "\tproperty x",
        "\t\t\tpartition deep",
    ],
    *[
        "\t\tentity 'unclosed",
        "entityRelationship R",
        " table indented",
        "\tcolumn ''",
        "\tColumn z",
        "\tcolumn =",
    ],
]
_TAGS = ["t1", "t2", "t3", "t10", "t11", "a.b", "(x|y)", "$1\\", "é", "two words"]
_PLATFORM_FILE_BODIES = [
    '{"metadata": {"displayName": "Old", "x": 1.5}, "é": []}',
    "{}",
    '{"metadata": 1}',
    "[]",
    "null",
    "{cut",
]
_FOLDER_NAMES = ["Team", "team", "TEAM", "Straße", "q1"]


def generate_tables(count: int) -> dict[str, list[dict]]:
    rng = random.Random(count)
    choice = rng.choice

    def generate_body() -> str:
        lines = []
        for header in rng.choices(_HEADERS, k=rng.randrange(9)):
            indent = "\t" * (header.count("\t") + choice([1] * 6 + [0, 2]))
            lines += [
                header,
                *(
                    f"{indent}lineageTag:{choice(['', ' '])}{choice(_TAGS)} "
                    for _ in range(choice([0, 1, 1, 1, 2]))
                ),
            ]
            lines += choice(
                [
                    [],
                    [],
                    ["/// see t10t1, aXb and a.b"],
                    [" dataType: int64", "\tsourceColumn: Id"],
                ]
            )
        return choice(["\n", "\r\n"]).join(
            ["table A", f"\tlineageTag: {choice(_TAGS)}", *lines]
        )

    definitions, files = [], []
    for definition_id in range(count):
        bodies_by_path = {
            path: generate_body() for path in _PATHS if rng.random() < 0.8
        } | {".platform": choice(_PLATFORM_FILE_BODIES), "model.tmdl": ""}
        bodies_by_path |= {
            f"entities/{index}.tmdl": "\tproperty a\n"
            for index in range(choice([0] * 5 + [20]))
        }
        bodies_by_path = bodies_by_path if rng.random() < 0.95 else {}
        files += [
            dict(definition_id=definition_id, file_path=path, body=text)
            for path, text in bodies_by_path.items()
        ]
        spec = "/".join(
            rng.choices(
                [*_FOLDER_NAMES, " STRASSE", "", "New", "new"], k=rng.randint(1, 3)
            )
        )
        definitions.append(
            dict(
                definition_id=definition_id,
                stage=choice(["build", "build", "live"]),
                workspace_id=rng.randrange(count // 12),
                display_name=choice(["Fleet", "fleet", 'Größe "𠮷"']),
                lakehouse_id=choice([None, 1]),
                folder_id=choice([None, None, rng.randrange(count)]),
                folder_spec=choice([None, None, " (Root)", "/", spec, spec, spec]),
                create_folder=rng.random() < 0.4,
                update_existing=rng.random() < 0.9,
                forced=rng.random() < 0.3,
                report_unresolved=choice([None, 0, 0, 0, 0, 2]),
                report_sha256=choice(
                    [None, "stale", *[compute_fingerprint(bodies_by_path)] * 8]
                ),
                saved_at=datetime(2024, 1, choice([1, 2])),
            )
        )
    workspace_count = count // 12
    folders = [
        dict(
            folder_id=folder_id,
            workspace_id=folder_id % workspace_count,
            parent_id=choice(
                [
                    None,
                    None,
                    folder_id + 1,
                    *rng.choices(
                        range(folder_id % workspace_count, count, workspace_count), k=4
                    ),
                ]
            ),
            folder_name=choice(_FOLDER_NAMES),
        )
        for folder_id in range(count)
    ]
    nested_folders = [
        dict(
            folder_id=-level,
            workspace_id=0,
            parent_id=1 - level if level > 1 else None,
            folder_name="d",
        )
        for level in range(1, 20)
    ]
    definitions[0] |= dict(stage="build", workspace_id=0, folder_spec="D/" * 20)
    return dict(
        definitions=definitions,
        definition_files=files,
        workspace_folders=folders + nested_folders,
    )
