import time

from bizlens.llm import memory
from bizlens.llm.memory import kept_between_tasks


def test_a_value_waits_for_the_next_task_and_is_then_dropped(monkeypatch):
    monkeypatch.setattr(memory, "WAIT", 0.3)
    made = []

    def make():
        made.append(object())
        return made[-1]

    for _ in range(3):
        with kept_between_tasks("x", make) as value:
            assert value is made[0]
    with kept_between_tasks("x", make):
        time.sleep(0.5)  # a value in use isn't dropped
    assert "x" in memory._kept and len(made) == 1
    time.sleep(0.8)
    assert "x" not in memory._kept
    with kept_between_tasks("x", make):
        assert len(made) == 2
