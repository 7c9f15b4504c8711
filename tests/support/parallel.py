"""Run parametrized test cases concurrently. Spark queries on small inputs are mostly idle, so this saves minutes."""

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 5


def parametrize_concurrently(case_names: Iterable[str]) -> Callable:
    """Parametrize a test over ``name``, running all selected cases in a thread pool when pytest reaches the first."""

    def decorator(test_func: Callable) -> Callable:
        futures: dict[str, Future] = {}

        @pytest.mark.parametrize("name", list(case_names))
        def test(name: str, request: pytest.FixtureRequest) -> None:
            if not futures:
                fixture_names = (
                    fixture
                    for fixture in inspect.signature(test_func).parameters
                    if fixture != "name"
                )
                fixtures = {
                    fixture: request.getfixturevalue(fixture)
                    for fixture in fixture_names
                }
                selected_cases = [
                    item.callspec.params["name"]
                    for item in request.session.items
                    if item.function is test
                ]
                with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                    futures.update(
                        {
                            case: pool.submit(test_func, name=case, **fixtures)
                            for case in selected_cases
                        }
                    )
            futures[name].result()

        return test

    return decorator
