"""Order lines of the three business units: validation rules, fact tables, dataset loads and load checks."""
