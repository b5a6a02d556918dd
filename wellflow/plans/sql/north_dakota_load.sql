-- North Dakota production as loaded: every row and value unchanged.
SELECT File_No, API_No, Pool, Date, BBLS_Oil, BBLS_Water, MCF_Gas, Days_Produced, Oil_Sold, MCF_Sold, MCF_Flared
FROM nd_production
