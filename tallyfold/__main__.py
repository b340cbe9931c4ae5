"""Command line: ``python -m tallyfold TABLES [--depth N]`` prints the entropy tree that
predicts fibrillation from the clinical flags in the folder TABLES, one node per line."""

from __future__ import annotations

import argparse

from tallyfold.plans.clinical import clinical_tree_report
from tallyfold.session import build_session


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyfold", description="Fit an entropy tree on clinical flags and print its nodes.")
    parser.add_argument("tables", help="folder that holds patient_records.parquet")
    parser.add_argument("--depth", type=int, default=2, help="largest depth of the tree")
    given = parser.parse_args(arguments)
    for node in clinical_tree_report(build_session(), given.tables, given.depth).orderBy("path").collect():
        test = f"{node.feature} <= {node.threshold}" if node.feature else f"predict {node.prediction}"
        print(f"{'  ' * node.depth}{node.path}: {test} ({node.n} records, {node.n_pos} positive)")


if __name__ == "__main__":
    main()
