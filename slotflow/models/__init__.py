"""Statistical lane models, all built on `slotflow.operators.days.get_valid_readings`."""
