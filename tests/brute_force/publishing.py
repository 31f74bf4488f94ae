"""Reference implementation of publishing. Each ``*_rows`` method gives the expected rows of the query of that name."""

import base64
import hashlib
import json
from collections import defaultdict
from contextlib import suppress

from tests.brute_force.text import first_true_condition, trim
from tests.brute_force.values import OBJECT_KINDS
from tests.helpers import group_rows


def sort_paths(paths) -> list[str]:
    return sorted(paths, key=lambda path: path.split("/"))


def compute_fingerprint(files: dict[str, str]) -> str:
    return hashlib.sha256(
        "".join(f"{path}\0{files[path]}\0" for path in sort_paths(files)).encode()
    ).hexdigest()


def _parse_leading_name(text: str) -> str | None:
    masked = text[1:].replace("''", "\0")
    if text.startswith("'") and "'" in masked:
        return masked.partition("'")[0].replace("\0", "'")
    return text.split()[0].partition("=")[0] or None


def parse_tagged_objects(body: str) -> dict[str, tuple[str, int]]:
    """Map each object path to its lineage tag and the line number of its first tag."""
    objects, scope = {}, {}
    for line_no, line in enumerate(body.replace("\r", "").split("\n"), 1):
        text = line.lstrip("\t")
        depth, words = len(line) - len(text), text.split(None, 1)
        if len(words) == 2 and words[0] in OBJECT_KINDS and text.startswith(words[0]):
            if (name := _parse_leading_name(words[1])) is not None:
                scope = {level: scope[level] for level in scope if level < depth} | {
                    depth: f"{words[0]} {name}"
                }
        elif text.startswith("lineageTag:") and max(scope, default=-2) == depth - 1:
            if len(tokens := text.partition(":")[2].split()) == 1:
                path = "/".join(scope.values())
                objects[path] = tokens[0], objects.get(path, (None, line_no))[1]
    return objects


def replace_lineage_tags(body: str, tag_map: dict[str, str]) -> str:
    sizes, tokens, pos = sorted(set(map(len, tag_map)), reverse=True), [], 0
    while pos < len(body):
        token = next(
            (
                body[pos : pos + size]
                for size in sizes
                if body[pos : pos + size] in tag_map
            ),
            body[pos],
        )
        tokens.append(tag_map.get(token, token))
        pos += len(token)
    return "".join(tokens)


def named(path: str, body: str, display_name: str) -> str:
    try:
        settings = json.loads(body) if path == ".platform" else None
    except ValueError:
        return body
    if not isinstance(settings, dict) or not isinstance(
        settings.get("metadata", {}), dict
    ):
        return body
    return json.dumps(
        settings
        | {"metadata": settings.get("metadata", {}) | {"displayName": display_name}},
        indent=2,
    )


def get_display_name(files: dict[str, str]) -> str | None:
    with suppress(ValueError, LookupError, TypeError):
        name = json.loads(files[".platform"])["metadata"]["displayName"]
        return name if isinstance(name, str) and name else None


def summarize_definition(files: dict[str, str]) -> tuple[set[str], int, int]:
    """The names of the entities, and the numbers of properties and relationships."""
    entity_paths = [
        path
        for path in files
        if path.startswith("entities/") and path.endswith(".tmdl")
    ]

    def count_lines(paths: list[str], prefix: str) -> int:
        return sum(
            line.startswith(prefix)
            for path in paths
            for line in files.get(path, "").split("\n")
        )

    names = {
        path.removeprefix("entities/").removesuffix(".tmdl") for path in entity_paths
    }
    return (
        names,
        count_lines(entity_paths, "\tproperty "),
        count_lines(["entityRelationships.tmdl"], "entityRelationship "),
    )


class ReferencePublisher:
    def __init__(self, definitions: list[dict], files: list[dict], folders: list[dict]):
        self.builds = [row for row in definitions if row["stage"] == "build"]
        self.live = group_rows(
            [row for row in definitions if row["stage"] == "live"],
            "workspace_id",
            "display_name",
        )
        self.children = group_rows(folders, "workspace_id", "parent_id")
        self.folders = {(row["workspace_id"], row["folder_id"]): row for row in folders}
        self.by_id = {row["definition_id"]: row for row in definitions}
        self.files = defaultdict(dict)
        for row in files:
            self.files[row["definition_id"]][row["file_path"]] = row["body"]

    def namesakes(self, build: dict) -> list[dict]:
        return self.live[build["workspace_id"], build["display_name"]]

    def pairs(self) -> list[tuple[int, int]]:
        return [
            (build["definition_id"], item["definition_id"])
            for build in self.builds
            for item in self.namesakes(build)
        ]

    def verdict(self, build: dict) -> str:
        files = self.files[build["definition_id"]]
        check_report = build["report_unresolved"] is not None and not build["forced"]
        return first_true_condition(
            no_definition="model.tmdl" not in files,
            bad_options=build["create_folder"] and build["folder_spec"] is None,
            unresolved=check_report and build["report_unresolved"],
            changed=check_report
            and build["report_sha256"] != compute_fingerprint(files),
            ok=True,
        )

    def carried(self, build_id: int, live_id: int) -> list[tuple]:
        rows = []
        paths = sort_paths(self.files[build_id].keys() & self.files[live_id].keys())
        for path in [
            p
            for is_table in (True, False)
            for p in paths
            if p.startswith("tables/") == is_table
        ]:
            new, old = parse_tagged_objects(
                self.files[build_id][path]
            ), parse_tagged_objects(self.files[live_id][path])
            for candidate in [
                (new[obj_path][0], old[obj_path][0], path, obj_path)
                for obj_path in new
                if obj_path in old
            ]:
                if candidate[0] != candidate[1] and all(
                    candidate[0] != row[0] and candidate[1] != row[1] for row in rows
                ):
                    rows.append(candidate)
        return rows

    def updated_files(self, build_id: int, live_id: int | None) -> dict[str, str]:
        tag_map = {row[0]: row[1] for row in self.carried(build_id, live_id)}
        return {
            path: replace_lineage_tags(body, tag_map)
            for path, body in self.files[build_id].items()
        }

    def deployed_files(self, build_id: int, live_id: int | None) -> dict[str, str]:
        tag_map = {row[0]: row[1] for row in self.carried(build_id, live_id)}
        name = self.by_id[build_id]["display_name"]
        return {
            path: replace_lineage_tags(named(path, body, name), tag_map)
            for path, body in self.files[build_id].items()
        }

    def folder(self, build: dict) -> tuple:
        spec = build["folder_spec"]
        if spec is None:
            return None, None, None
        remaining = (
            []
            if trim(spec).lower() in ("root", "(root)")
            else list(filter(None, map(trim, spec.split("/"))))
        )
        status, folder_id = "found" if remaining else "root", None
        while remaining and status == "found":
            candidates = [
                row
                for row in self.children[build["workspace_id"], folder_id]
                if row["folder_name"].casefold() == remaining[0].casefold()
            ]
            matches = [
                row for row in candidates if row["folder_name"] == remaining[0]
            ] or candidates
            status = first_true_condition(
                found=len(matches) == 1,
                ambiguous=matches,
                create=build["create_folder"],
                missing=True,
            )
            if status == "found":
                folder_id, remaining = matches[0]["folder_id"], remaining[1:]
        return status, folder_id, "/".join(remaining)

    def definition_objects_rows(self):
        for definition_id, files in self.files.items():
            for path, body in files.items():
                yield from (
                    (definition_id, path, obj_path, *tag_info)
                    for obj_path, tag_info in parse_tagged_objects(body).items()
                )

    def id_carryover_rows(self):
        return [(*pair, *row) for pair in self.pairs() for row in self.carried(*pair)]

    def definition_diff_rows(self):
        for pair in self.pairs():
            new = self.updated_files(*pair)
            old = self.files[pair[1]]
            for path in new.keys() | old.keys():
                unchanged = new.get(path, "").replace("\r", "") == old.get(
                    path, ""
                ).replace("\r", "")
                yield *pair, path, first_true_condition(
                    added=path not in old,
                    removed=path not in new,
                    same=unchanged,
                    changed=True,
                )

    def folder_resolution_rows(self):
        return [
            (build["definition_id"], *self.folder(build))
            for build in self.builds
            if build["folder_spec"] is not None
        ]

    def deploy_dry_run_rows(self):
        for build in self.builds:
            for path, body in (
                self.files[build["definition_id"]].items()
                if self.verdict(build) == "ok"
                else []
            ):
                payload = base64.b64encode(
                    named(path, body, build["display_name"]).encode()
                ).decode()
                yield build["definition_id"], path, build[
                    "display_name"
                ], payload, "InlineBase64"

    def deploy_definitions_rows(self):
        deployed_targets = set()
        for build in sorted(
            self.builds,
            key=lambda row: (row["saved_at"], row["definition_id"]),
            reverse=True,
        ):
            status, folder_id, _ = self.folder(build)
            candidates = self.namesakes(build)
            in_folder = [
                item
                for item in candidates
                if status in ("root", "found") and item["folder_id"] == folder_id
            ]
            candidates = in_folder if len(in_folder) == 1 else candidates
            target_id = candidates[0]["definition_id"] if candidates else None
            outcome = first_true_condition(
                refused=self.verdict(build) != "ok",
                folder_error=status in ("missing", "ambiguous"),
                exists=candidates and not build["update_existing"],
                ambiguous=len(candidates) > 1,
                superseded=(build["workspace_id"], build["display_name"], target_id)
                in deployed_targets,
                updated=candidates,
                created=True,
            )
            if outcome in ("created", "updated"):
                deployed_targets.add(
                    (build["workspace_id"], build["display_name"], target_id)
                )
            update_fields = [None] * 3
            if outcome == "updated":
                update_fields = [
                    target_id,
                    len(self.carried(build["definition_id"], target_id)),
                    status is not None and not in_folder,
                ]
            yield build["definition_id"], outcome, *update_fields

    def deploy_rollback_rows(self):
        for build_id, _, target_id, *_ in self.deploy_definitions_rows():
            if target_id is not None:
                new, old = (
                    self.deployed_files(build_id, target_id),
                    self.files[target_id],
                )
                reverted = sum(old[path] != new[path] for path in old.keys() & new)
                counts = len(new.keys() - old), len(old.keys() - new), reverted
                yield target_id, build_id, compute_fingerprint(
                    new
                ), compute_fingerprint(old), *counts, self.by_id[target_id]["folder_id"]

    def deploy_plain_folders_rows(self):
        publisher = ReferencePublisher(
            [row for row in self.by_id.values() if row["stage"] == "live"],
            [],
            [*self.folders.values()],
        )
        publisher.files.update(self.files)
        for build in self.builds:
            build_id, files = build["definition_id"], self.files[build["definition_id"]]
            if "definition/model.tmdl" in files:
                files = {
                    path.partition("/")[2]: body
                    for path, body in files.items()
                    if path.startswith("definition/")
                }
            if error := first_true_condition(
                no_definition="model.tmdl" not in files,
                no_name=get_display_name(files) is None,
            ):
                yield build_id, get_display_name(files), error, *[None] * 4
            else:
                publisher.files[build_id] = files
                publisher.by_id[build_id] = build | dict(
                    display_name=get_display_name(files), report_unresolved=None
                )
                publisher.builds.append(publisher.by_id[build_id])
        for (
            build_id,
            outcome,
            target_id,
            tags_kept,
            _,
        ) in publisher.deploy_definitions_rows():
            deployed = (
                publisher.deployed_files(build_id, target_id)
                if outcome in ("created", "updated")
                else None
            )
            summary = (
                (len(deployed), compute_fingerprint(deployed))
                if deployed
                else (None, None)
            )
            yield build_id, publisher.by_id[build_id][
                "display_name"
            ], outcome, target_id, tags_kept, *summary

    def deploy_preview_rows(self):
        deployed = defaultdict(dict)
        for item_key, items in self.live.items():
            deployed[item_key] = {
                item["definition_id"]: self.files[item["definition_id"]]
                for item in items
            }
        for build_id, outcome, target_id, *_ in self.deploy_definitions_rows():
            if outcome in ("created", "updated"):
                item_key = (
                    self.by_id[build_id]["workspace_id"],
                    self.by_id[build_id]["display_name"],
                )
                deployed[item_key][target_id] = self.deployed_files(build_id, target_id)
        for build in self.builds:
            build_id = build["definition_id"]
            candidates = [
                *deployed[build["workspace_id"], build["display_name"]].values()
            ]
            error = first_true_condition(
                no_definition="model.tmdl" not in self.files[build_id],
                ambiguous=len(candidates) > 1,
            )
            if error:
                yield build_id, error, *[None] * 13
                continue
            publisher = ReferencePublisher([], [], [])
            publisher.files.update(
                new=self.deployed_files(build_id, None),
                old=candidates[0] if candidates else {},
            )
            new, old = publisher.updated_files("new", "old"), publisher.files["old"]
            changed = sum(
                new[path].replace("\r", "") != old[path].replace("\r", "")
                for path in new.keys() & old
            )
            file_changes = len(new.keys() - old), len(old.keys() - new), changed
            (before, after), properties, relationships = zip(
                summarize_definition(old), summarize_definition(new)
            )
            counts = (len(before), len(after), *properties, *relationships)
            removed = sorted(before - after)
            entity_changes = (
                len(after - before),
                len(removed),
                ", ".join(removed[:15]),
                len(removed[15:]),
            )
            yield build_id, (
                "update" if candidates else "create"
            ), *file_changes, *counts, *entity_changes

    def path(self, workspace_id: int, folder_id: int | None) -> str:
        visited = {}
        while (workspace_id, folder_id) in self.folders and folder_id not in visited:
            visited[folder_id] = self.folders[workspace_id, folder_id]["folder_name"]
            folder_id = self.folders[workspace_id, folder_id]["parent_id"]
        return "/".join(reversed(visited.values())) if visited else "/"

    def promote_items_rows(self):
        existing_keys = {key for key, items in self.live.items() if items}
        for source_id, item in sorted(
            entry for entry in self.by_id.items() if entry[1]["stage"] == "live"
        ):
            folder_key, name = (item["workspace_id"], item["folder_id"]), item[
                "display_name"
            ] + "_Prod"
            outcome = first_true_condition(
                no_definition="model.tmdl" not in self.files[source_id],
                folder_missing=folder_key[1] is not None
                and folder_key not in self.folders,
                exists=(folder_key[0], name) in existing_keys,
                created=True,
            )
            created_fields = [None] * 4
            if outcome == "created":
                existing_keys.add((folder_key[0], name))
                files = {
                    path: named(path, body, name)
                    for path, body in self.files[source_id].items()
                }
                created_fields = (
                    f"Promoted from {item['display_name']}",
                    folder_key[1],
                    self.path(*folder_key),
                    compute_fingerprint(files),
                )
            yield source_id, name, outcome, *created_fields
