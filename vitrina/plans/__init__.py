"""Jobs built from the operators: the sales warehouse, sales analysis, wine profiling and ERP imports."""
