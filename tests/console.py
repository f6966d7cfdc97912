"""What the tasks of a job print, which only the process that they run in can show."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SESSION = """from tidewater.session import build_session
spark = build_session("console", master="local[4]", conf={"spark.ui.showConsoleProgress": "false"})
"""


def printed(code: str) -> str:
    """Everything that ``code``, run with a session ``spark`` of its own, writes to the console."""
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([ROOT, os.path.join(ROOT, "tests")])}
    done = subprocess.run([sys.executable, "-c", SESSION + code + "\nspark.stop()"], env=env, text=True, timeout=300, check=True,
                          stdout=subprocess.PIPE, stderr=subprocess.STDOUT)
    return done.stdout
