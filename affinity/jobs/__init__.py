"""File-based jobs that read input files, reject invalid lines, and compute and write a result.

Each job writes its report to ``<output_path>/result`` and invalid lines to ``<output_path>/rejected``. A rerun,
including after an interruption, overwrites those directories and leaves the rest of the output path unchanged.
"""
