"""Apply one corpus operator to a folder of tables and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from marketlens.llm import plans
from marketlens.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.benchmark_contamination,
        plans.personal_data_surrogates,
        plans.toxicity_grades,
        plans.repeated_substrings,
        plans.quality_resampling,
        plans.redacted_secrets,
        plans.near_duplicate_components,
        plans.nearest_embeddings,
        plans.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan selected on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m marketlens.llm", description=__doc__
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "--data", required=True, help="folder of tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--key-file", type=argparse.FileType(), help="holds the surrogates' key"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    if (PLANS[args.plan] is plans.personal_data_surrogates) != bool(args.key_file):
        parser.error(
            "personal_data_surrogates needs --key-file, and no other plan takes it"
        )
    plan_kwargs = {"key": args.key_file.read().strip()} if args.key_file else {}
    PLANS[args.plan](
        build_session(args.master), args.data, **plan_kwargs
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
