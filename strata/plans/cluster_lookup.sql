-- Person document, cluster and modality from the cluster extract.
SELECT ra_cob AS COD_RA_PMA, CLUSTER AS DSC_CLUSTER_PMA, modalidade AS DSC_CD_STATUS_COBRANCA FROM cluster_raw
