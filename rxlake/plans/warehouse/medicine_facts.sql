-- The facts without the hospital products that the crosswalk does not know.
SELECT * EXCLUDE (known) FROM mapped_facts WHERE known OR feed <> 'SCMD'
