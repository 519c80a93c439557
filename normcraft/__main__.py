"""Command-line runner: ``python -m normcraft JOB BASE_DIR OUTPUT`` (or through
spark-submit) runs one job on the tables under BASE_DIR and writes its result as
Parquet to OUTPUT, partitioned by export when the result has a ``source_file``
column. ``python -m normcraft --list`` lists the jobs."""

from __future__ import annotations

import argparse
import inspect

from normcraft.plans import audits, batch, calculators, landing, models, norm_sets, progress, reports, snapshots

MODULES = (calculators, norm_sets, snapshots, audits, reports, progress, models, batch, landing)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "base_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="normcraft", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in registry or not (args.base_dir and args.output):
        parser.error("give a job from --list, a base directory and an output path")
    from normcraft.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if "source_file" in result.columns:
        writer = writer.partitionBy("source_file")
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
