import subprocess
import sys


def test_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "vitrina", "--list"], capture_output=True, text=True, check=True)
    names = out.stdout.split()
    assert "warehouse_load" in names and "sales_insights" in names and "product_margin" in names
