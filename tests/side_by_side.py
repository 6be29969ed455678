"""Run test modules in parallel processes, each with its own Spark session, since one session leaves most cores idle."""

import io
import multiprocessing
import queue
import sys
from contextlib import redirect_stdout
from itertools import chain, groupby, pairwise

import pytest
from _pytest.runner import runtestprotocol


def _group_items_by_module(session: pytest.Session) -> list[list[pytest.Item]]:
    return [list(items) for _, items in groupby(session.items, lambda item: item.path)]


class _WorkerPlugin:
    """Pytest plugin that takes module indices from `waiting`, runs those modules and puts the results on `reports`."""

    def __init__(self, module_queue, report_queue):
        self.waiting = module_queue
        self.reports = report_queue

    def run(self, *args: str) -> None:
        with redirect_stdout(io.StringIO()) as output:
            exit_code = pytest.main(list(args), plugins=[self])
        if exit_code:
            sys.exit(output.getvalue())

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        modules = _group_items_by_module(session)
        config = session.config
        assigned_items = (
            item
            for module_index in iter(self.waiting.get, None)
            for item in modules[module_index]
        )
        for item, next_item in pairwise(chain(assigned_items, [None])):
            for report in runtestprotocol(item, log=False, nextitem=next_item):
                self.reports.put(
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                )
        return True


def run_modules_in_parallel(session: pytest.Session, num_workers: int) -> None:
    """Distribute the collected tests to workers by module and report their results in the main session."""
    # Imported libraries have started threads by now, so a fork could deadlock. Each worker re-collects the tests.
    context = multiprocessing.get_context("spawn")
    config = session.config
    module_queue = context.SimpleQueue()
    report_queue = context.Queue()
    for module_index in [
        *reversed(range(len(_group_items_by_module(session)))),
        *[None] * num_workers,
    ]:
        module_queue.put(module_index)

    def create_worker() -> multiprocessing.Process:
        basetemp_arg = f"--basetemp={config._tmp_path_factory.mktemp('process')}"
        return context.Process(
            target=_WorkerPlugin(module_queue, report_queue).run,
            args=(*config.invocation_params.args, basetemp_arg),
        )

    workers = [create_worker() for _ in range(num_workers)]
    finished_count = 0
    for worker in workers:
        worker.start()
    try:
        while finished_count < len(session.items) and not session.shouldfail:
            try:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=report_queue.get(timeout=5)
                )
            except queue.Empty:
                if any(worker.exitcode for worker in workers):
                    raise session.Failed("a test process died") from None
                continue
            config.hook.pytest_runtest_logreport(report=report)
            finished_count += report.when == "teardown"
    finally:
        for worker in workers:
            worker.terminate()
