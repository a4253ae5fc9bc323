"""``DataFrame -> DataFrame`` building blocks of the jobs in ``balancete.plans``."""
