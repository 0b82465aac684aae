"""Clinical operations: schedules, patient journeys, referrals and treatment patterns."""
